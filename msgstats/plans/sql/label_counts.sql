-- Stored messages per training flag and label, with the share within the flag.
SELECT is_train, true_label, CAST(count(*) AS BIGINT) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY is_train) AS share
FROM message_store GROUP BY is_train, true_label
