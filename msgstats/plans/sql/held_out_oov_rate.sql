-- Share of held-out token occurrences whose word is in the training vocabulary.
WITH vocab AS (
  SELECT DISTINCT unnest(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS word FROM message_store WHERE is_train = 1
), held AS (
  SELECT true_label, regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]') AS tokens FROM message_store WHERE is_train = 0
), occ AS (
  SELECT true_label, unnest(tokens) AS word FROM held
), tok AS (
  SELECT true_label, count(*) AS tokens, count(v.word) AS known_tokens
  FROM occ LEFT JOIN vocab v USING (word) WHERE occ.word <> ' ' GROUP BY true_label
), msgs AS (
  SELECT true_label, count(*) AS messages FROM held GROUP BY true_label
)
SELECT CAST(m.true_label AS INTEGER) AS true_label, CAST(m.messages AS BIGINT) AS messages,
       CAST(coalesce(t.tokens, 0) AS BIGINT) AS tokens, CAST(coalesce(t.known_tokens, 0) AS BIGINT) AS known_tokens,
       CAST(t.known_tokens AS DOUBLE) / nullif(t.tokens, 0) AS known_share
FROM msgs m LEFT JOIN tok t ON m.true_label IS NOT DISTINCT FROM t.true_label
