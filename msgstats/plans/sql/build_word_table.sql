-- The word table: statistics of the training messages with ids in code-point order.
WITH occurrences AS (
  SELECT true_label, unnest(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS word
  FROM message_store WHERE is_train = 1
), counts AS (
  SELECT word,
         CAST(count(*) FILTER (WHERE true_label = 1) AS BIGINT) AS true_pos_num,
         CAST(count(*) FILTER (WHERE true_label = 0) AS BIGINT) AS true_neg_num
  FROM occurrences WHERE word <> ' ' GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY word) AS BIGINT) AS id, word,
       CAST(NULL AS INTEGER) AS is_stopword, CAST(NULL AS INTEGER) AS word_length, CAST(NULL AS VARCHAR) AS topic,
       true_pos_num, true_neg_num, CAST(NULL AS BIGINT) AS all_num,
       CAST(true_neg_num AS DOUBLE) / nullif(true_pos_num + true_neg_num, 0) AS true_neg_pro,
       CAST(NULL AS BIGINT) AS predicted_pos_num, CAST(NULL AS BIGINT) AS predicted_neg_num
FROM counts
