-- Link hosts in delivered spam: lines per label, carriers and first arrival.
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
), readable AS (
  SELECT DISTINCT file_name, line_no, file_time, label, content
  FROM parsed WHERE field_count = 3 AND id IS NOT NULL AND label IS NOT NULL AND content IS NOT NULL
), links AS (
  SELECT file_name, line_no, file_time, label,
         unnest(list_distinct(list_transform(
           string_split_regex(content, '(?i)https?://')[2:],
           lambda x: lower(rtrim(regexp_extract(x, '^[A-Za-z0-9.-]*'), '.'))))) AS host
  FROM readable
)
SELECT host,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS spam_lines,
       CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS ham_lines,
       CAST(count(DISTINCT nullif(regexp_extract(file_name, '(?:^|/)inbox/([^/]+)/', 1), '')) FILTER (WHERE label = 1) AS BIGINT) AS carriers,
       min(file_time) FILTER (WHERE label = 1) AS first_seen
FROM links WHERE host <> '' GROUP BY host HAVING count(*) FILTER (WHERE label = 1) > 0
