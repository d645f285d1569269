-- Every violation of the message table's constraints and derived columns.
WITH dup AS (
  SELECT id FROM message_store WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
), checks AS (
  SELECT m.id, [
    CASE WHEN m.id IS NULL THEN 'null_id' END,
    CASE WHEN m.id IN (SELECT id FROM dup) THEN 'duplicate_id' END,
    CASE WHEN content IS NULL THEN 'null_content' END,
    CASE WHEN is_train IS NULL OR is_train NOT IN (0, 1) THEN 'bad_is_train' END,
    CASE WHEN true_label IS NULL OR true_label NOT IN (0, 1) THEN 'bad_label' END,
    CASE WHEN m.id IS NOT NULL AND true_label IS NOT NULL AND content IS NOT NULL
          AND message_length IS DISTINCT FROM
              length(CAST(m.id AS VARCHAR) || chr(9) || CAST(true_label AS VARCHAR) || chr(9) || content)
         THEN 'length_mismatch' END,
    CASE WHEN split_result_string IS NOT NULL AND split_result_num IS DISTINCT FROM
              (CASE WHEN split_result_string = '' THEN 0 ELSE len(string_split(split_result_string, '///')) END)
         THEN 'token_count_mismatch' END
  ] AS c
  FROM message_store m
)
SELECT id, check_name FROM (SELECT id, unnest(c) AS check_name FROM checks) WHERE check_name IS NOT NULL
