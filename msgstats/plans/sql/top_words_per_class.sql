-- The 10 most frequent words of spam and of ham training messages.
WITH occurrences AS (
  SELECT true_label, unnest(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS word
  FROM message_store WHERE is_train = 1
), counts AS (
  SELECT word,
         CAST(count(*) FILTER (WHERE true_label = 1) AS BIGINT) AS true_pos_num,
         CAST(count(*) FILTER (WHERE true_label = 0) AS BIGINT) AS true_neg_num
  FROM occurrences WHERE word <> ' ' GROUP BY word
), per_class AS (
  SELECT 1 AS true_label, word, true_pos_num AS n FROM counts WHERE true_pos_num > 0
  UNION ALL
  SELECT 0 AS true_label, word, true_neg_num AS n FROM counts WHERE true_neg_num > 0
), ranked AS (
  SELECT true_label, CAST(row_number() OVER (PARTITION BY true_label ORDER BY n DESC, word) AS INTEGER) AS word_rank,
         word, n
  FROM per_class
)
SELECT CAST(true_label AS INTEGER) AS true_label, word_rank, word, n FROM ranked WHERE word_rank <= 10
