-- Word statistics of loadable delivered lines per carrier of their file.
WITH stripped AS (
  SELECT file_name, line_no, file_time, value,
         regexp_replace(value, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS line
  FROM sms_lines
), fielded AS (
  SELECT *, string_split(line, chr(9)) AS f FROM stripped
), parsed AS (
  SELECT file_name, line_no, file_time, value, line,
         CAST(length(line) AS INTEGER) AS message_length,
         len(f) AS field_count,
         CASE WHEN len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
         CASE WHEN len(f) = 3 AND regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS label,
         CASE WHEN len(f) = 3 THEN f[3] END AS content
  FROM fielded
), base AS (
  SELECT *,
         CASE WHEN field_count <> 3 THEN 'field_count'
              WHEN id IS NULL THEN 'null_id'
              WHEN label IS NULL THEN 'bad_label'
              WHEN content IS NULL THEN 'null_content' END AS base_reason
  FROM parsed
), valid_counts AS (
  SELECT id, count(*) AS n FROM base WHERE base_reason IS NULL GROUP BY id
), validated AS (
  SELECT b.*,
         coalesce(b.base_reason,
                  CASE WHEN b.id IN (SELECT id FROM message_store WHERE id IS NOT NULL) THEN 'existing_id' END,
                  CASE WHEN v.n >= 2 THEN 'duplicate_id' END) AS reject_reason
  FROM base b LEFT JOIN valid_counts v ON b.base_reason IS NULL AND b.id = v.id
), occ AS (
  SELECT nullif(regexp_extract(file_name, '(?:^|/)inbox/([^/]+)/', 1), '') AS carrier, label AS true_label,
         unnest(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS word
  FROM validated WHERE reject_reason IS NULL
), counts AS (
  SELECT carrier, word,
         CAST(count(*) FILTER (WHERE true_label = 1) AS BIGINT) AS true_pos_num,
         CAST(count(*) FILTER (WHERE true_label = 0) AS BIGINT) AS true_neg_num
  FROM occ WHERE word <> ' ' GROUP BY carrier, word
)
SELECT carrier, word, true_pos_num, true_neg_num,
       CAST(true_neg_num AS DOUBLE) / nullif(true_pos_num + true_neg_num, 0) AS true_neg_pro
FROM counts
