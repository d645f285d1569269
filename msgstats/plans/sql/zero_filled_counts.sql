-- Spam (label 1) counts over the whole training vocabulary, 0 where absent.
SELECT word, CAST(count(*) FILTER (WHERE true_label = 1) AS BIGINT) AS n FROM (
  SELECT true_label, unnest(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS word
  FROM message_store WHERE is_train = 1
) GROUP BY word
