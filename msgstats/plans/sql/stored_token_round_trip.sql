-- Tokens encoded in the '///' format, decoded back, and whether they survive.
WITH t AS (
  SELECT id, regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]') AS tokens FROM message_store
), e AS (
  SELECT id, tokens, array_to_string(tokens, '///') AS encoded FROM t
)
SELECT id, encoded, string_split(encoded, '///') AS decoded,
       coalesce(string_split(encoded, '///') = tokens, encoded IS NULL AND tokens IS NULL) AS survives
FROM e
