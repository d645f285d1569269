-- The three highest TF-IDF candidate words of every message.
WITH stopset AS (
  SELECT DISTINCT regexp_replace(word, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS word FROM stopwords
  WHERE regexp_replace(word, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
), occ AS (
  SELECT id, unnest(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS word FROM message_store
), cand AS (
  SELECT id, word FROM occ
  WHERE regexp_matches(word, '[\p{L}\p{Nd}]') AND word NOT IN (SELECT word FROM stopset)
), tf AS (
  SELECT id, word, count(*) AS tf FROM cand GROUP BY id, word
), df AS (
  SELECT word, count(*) AS df FROM tf GROUP BY word
), scored AS (
  SELECT id, word, tf * ln((SELECT count(*) FROM message_store) / df) AS score FROM tf JOIN df USING (word)
), ranked AS (
  SELECT id, word, row_number() OVER (PARTITION BY id ORDER BY score DESC, word) AS r FROM scored
)
SELECT m.id,
       max(word) FILTER (WHERE r = 1) AS keyword1,
       max(word) FILTER (WHERE r = 2) AS keyword2,
       max(word) FILTER (WHERE r = 3) AS keyword3
FROM message_store m LEFT JOIN ranked USING (id)
GROUP BY m.id
