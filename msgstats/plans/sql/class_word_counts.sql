-- Occurrences of each word in the training spam messages (label 1).
SELECT word, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT unnest(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS word
  FROM message_store WHERE is_train = 1 AND true_label = 1
) GROUP BY word
