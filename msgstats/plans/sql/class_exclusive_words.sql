-- Words found in only one class of the training messages (minimum count 1).
WITH occurrences AS (
  SELECT true_label, unnest(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS word
  FROM message_store WHERE is_train = 1
), counts AS (
  SELECT word,
         CAST(count(*) FILTER (WHERE true_label = 1) AS BIGINT) AS true_pos_num,
         CAST(count(*) FILTER (WHERE true_label = 0) AS BIGINT) AS true_neg_num
  FROM occurrences WHERE word <> ' ' GROUP BY word
)
SELECT word, CASE WHEN true_neg_num = 0 THEN 'spam' ELSE 'ham' END AS only_in,
       greatest(true_pos_num, true_neg_num) AS n
FROM counts
WHERE (true_pos_num = 0 AND true_neg_num >= 1) OR (true_neg_num = 0 AND true_pos_num >= 1)
