-- Stored message length statistics per label.
SELECT true_label, CAST(count(*) AS BIGINT) AS messages,
       CAST(min(message_length) AS INTEGER) AS min_length, CAST(max(message_length) AS INTEGER) AS max_length,
       avg(message_length) AS mean_length, stddev_samp(message_length) AS stddev_length,
       avg(length(content)) AS content_chars_mean
FROM message_store GROUP BY true_label
