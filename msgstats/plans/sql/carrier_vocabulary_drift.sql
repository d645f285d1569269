-- Words whose share of a carrier's spam lines at least doubled from one week to the next.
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
), spam AS (
  SELECT regexp_extract(file_name, '(?:^|/)inbox/([^/]+)/', 1) AS carrier,
         CAST(date_trunc('week', file_time AT TIME ZONE 'UTC') AS DATE) AS week_start, content
  FROM readable WHERE label = 1
), totals AS (
  SELECT carrier, week_start, count(*) AS n FROM spam WHERE carrier <> '' GROUP BY ALL
), words AS (
  SELECT carrier, week_start, unnest(list_distinct(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]'))) AS word
  FROM spam WHERE carrier <> ''
), counts AS (
  SELECT carrier, week_start, word, count(*) AS n FROM words WHERE word <> ' ' GROUP BY ALL
), shares AS (
  SELECT c.carrier, c.week_start, c.word, CAST(c.n AS BIGINT) AS lines, c.n / t.n AS share, coalesce(b.n, 0) / p.n AS previous_share
  FROM counts c
  JOIN totals t ON t.carrier = c.carrier AND t.week_start = c.week_start
  JOIN totals p ON p.carrier = c.carrier AND p.week_start = c.week_start - 7
  LEFT JOIN counts b ON b.carrier = c.carrier AND b.week_start = c.week_start - 7 AND b.word = c.word
  WHERE c.n >= 10 AND p.n >= 10
)
SELECT carrier, week_start, word, lines, share, previous_share FROM shares WHERE share >= 2 * previous_share
