-- Every delivered line parsed into id, label, content and the stripped line length.
WITH stripped AS (
  SELECT file_name, line_no,
         regexp_replace(value,
           '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
           '', 'g') AS line
  FROM sms_lines
), fielded AS (
  SELECT *, string_split(line, chr(9)) AS f FROM stripped
)
SELECT file_name, line_no, line,
       CAST(length(line) AS INTEGER) AS message_length,
       CAST(len(f) AS INTEGER) AS field_count,
       CASE WHEN len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
       CASE WHEN len(f) = 3 AND regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS label,
       CASE WHEN len(f) = 3 THEN f[3] END AS content
FROM fielded
