-- Token totals of the training messages per label.
WITH t AS (
  SELECT true_label, regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]') AS tokens FROM message_store WHERE is_train = 1
)
SELECT true_label, CAST(count(*) AS BIGINT) AS messages, CAST(sum(len(tokens)) AS BIGINT) AS total_tokens,
       sum(len(tokens)) / count(*) AS mean_tokens, CAST(max(len(tokens)) AS INTEGER) AS max_tokens,
       CAST(count(*) FILTER (WHERE len(tokens) = 0) AS BIGINT) AS empty_messages,
       CAST(sum(len(list_filter(tokens, lambda x: x <> ' '))) AS BIGINT) AS nonspace_tokens
FROM t GROUP BY true_label
