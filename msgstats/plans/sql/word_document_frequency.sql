-- Training messages of each label that contain each word.
WITH occ AS (
  SELECT DISTINCT id, true_label, unnest(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS word
  FROM message_store WHERE is_train = 1
)
SELECT word, CAST(count(*) FILTER (WHERE true_label = 1) AS BIGINT) AS spam_messages,
       CAST(count(*) FILTER (WHERE true_label = 0) AS BIGINT) AS ham_messages
FROM occ WHERE word <> ' ' GROUP BY word
