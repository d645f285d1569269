-- Tokens without stopwords and white space, in the stored format, and their count.
WITH stopset AS (
  SELECT DISTINCT regexp_replace(word, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS word FROM stopwords
  WHERE regexp_replace(word, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
), t AS (
  SELECT id, regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]') AS tokens FROM message_store
), s AS (
  SELECT coalesce(list(word), []) AS stops FROM stopset
), c AS (
  SELECT id, list_filter(tokens, lambda x: NOT list_contains(s.stops, x)
                                   AND NOT regexp_full_match(x, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS clean
  FROM t, s
)
SELECT id, array_to_string(clean, '///') AS split_result_clean_string,
       CAST(len(clean) AS INTEGER) AS split_result_clean_num
FROM c
