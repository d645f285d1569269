-- The word table with stopword flag, word length and total occurrences filled.
WITH occurrences AS (
  SELECT true_label, unnest(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS word
  FROM message_store WHERE is_train = 1
), counts AS (
  SELECT word,
         CAST(count(*) FILTER (WHERE true_label = 1) AS BIGINT) AS true_pos_num,
         CAST(count(*) FILTER (WHERE true_label = 0) AS BIGINT) AS true_neg_num
  FROM occurrences WHERE word <> ' ' GROUP BY word
), stopset AS (
  SELECT DISTINCT regexp_replace(word, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS word FROM stopwords
  WHERE regexp_replace(word, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
)
SELECT CAST(row_number() OVER (ORDER BY c.word) AS BIGINT) AS id, c.word,
       CAST(CASE WHEN s.word IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_stopword,
       CAST(length(c.word) AS INTEGER) AS word_length, CAST(NULL AS VARCHAR) AS topic,
       true_pos_num, true_neg_num, CAST(true_pos_num + true_neg_num AS BIGINT) AS all_num,
       CAST(true_neg_num AS DOUBLE) / nullif(true_pos_num + true_neg_num, 0) AS true_neg_pro,
       CAST(NULL AS BIGINT) AS predicted_pos_num, CAST(NULL AS BIGINT) AS predicted_neg_num
FROM counts c LEFT JOIN stopset s ON c.word = s.word
