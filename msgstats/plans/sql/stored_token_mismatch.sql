-- Messages whose stored token string differs from a fresh tokenization.
WITH t AS (
  SELECT id, coalesce(string_split(split_result_string, '///'), []) AS s,
         coalesce(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]'), []) AS f
  FROM message_store
), d AS (
  SELECT id, s, f,
         (SELECT min(i) FROM range(0, least(len(s), len(f))) r(i) WHERE s[i + 1] <> f[i + 1]) AS first_diff
  FROM t
)
SELECT id, CAST(len(s) AS INTEGER) AS stored_count, CAST(len(f) AS INTEGER) AS fresh_count,
       CAST(coalesce(first_diff, least(len(s), len(f))) AS INTEGER) AS first_difference
FROM d WHERE s <> f
