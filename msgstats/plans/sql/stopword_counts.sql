-- Stopword token occurrences per message.
WITH stopset AS (
  SELECT DISTINCT regexp_replace(word, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS word FROM stopwords
  WHERE regexp_replace(word, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
), t AS (
  SELECT id, content, regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]') AS tokens FROM message_store
), s AS (
  SELECT coalesce(list(word), []) AS stops FROM stopset
)
SELECT id, CAST(CASE WHEN content IS NULL THEN NULL
                     ELSE len(list_filter(tokens, lambda x: list_contains(s.stops, x))) END AS INTEGER) AS stopword_num
FROM t, s
