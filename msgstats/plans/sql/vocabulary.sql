-- Distinct words of the training messages, the single space included.
SELECT DISTINCT unnest(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS word
FROM message_store WHERE is_train = 1
