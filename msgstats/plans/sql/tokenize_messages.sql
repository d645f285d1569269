-- Each stored message's ordered token array and its length.
SELECT id,
       regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]') AS tokens,
       CAST(len(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS INTEGER) AS token_count
FROM message_store
