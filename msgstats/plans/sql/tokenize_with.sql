-- Each stored message split at every single space, as the example segmenter does.
SELECT id, string_split(content, ' ') AS tokens FROM message_store
