-- One row per token occurrence of every stored message.
WITH t AS (
  SELECT id, is_train, true_label, regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]') AS tokens FROM message_store
)
SELECT id, is_train, true_label, CAST(i - 1 AS INTEGER) AS token_position, tokens[i] AS word
FROM t, range(1, len(tokens) + 1) r(i)
