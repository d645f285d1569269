-- Stored word counts plus the training counts; new words numbered after the largest id.
WITH occurrences AS (
  SELECT true_label, unnest(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS word
  FROM message_store WHERE is_train = 1
), counts AS (
  SELECT word,
         CAST(count(*) FILTER (WHERE true_label = 1) AS BIGINT) AS true_pos_num,
         CAST(count(*) FILTER (WHERE true_label = 0) AS BIGINT) AS true_neg_num
  FROM occurrences WHERE word <> ' ' GROUP BY word
), merged AS (
  SELECT s.id, coalesce(s.word, c.word) AS word,
         coalesce(s.true_pos_num, 0) + coalesce(c.true_pos_num, 0) AS true_pos_num,
         coalesce(s.true_neg_num, 0) + coalesce(c.true_neg_num, 0) AS true_neg_num
  FROM word_store s FULL OUTER JOIN counts c ON s.word = c.word
), numbered AS (
  SELECT coalesce(id, (SELECT max(id) FROM word_store)
                      + row_number() OVER (PARTITION BY id IS NULL ORDER BY word)) AS id,
         word, true_pos_num, true_neg_num
  FROM merged
)
SELECT CAST(id AS BIGINT) AS id, word,
       CAST(NULL AS INTEGER) AS is_stopword, CAST(NULL AS INTEGER) AS word_length, CAST(NULL AS VARCHAR) AS topic,
       CAST(true_pos_num AS BIGINT) AS true_pos_num, CAST(true_neg_num AS BIGINT) AS true_neg_num,
       CAST(NULL AS BIGINT) AS all_num,
       CAST(true_neg_num AS DOUBLE) / nullif(true_pos_num + true_neg_num, 0) AS true_neg_pro,
       CAST(NULL AS BIGINT) AS predicted_pos_num, CAST(NULL AS BIGINT) AS predicted_neg_num
FROM numbered
