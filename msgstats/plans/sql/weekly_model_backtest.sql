-- Each week's lines as judged by a naive Bayes model trained on all earlier weeks.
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
), lines AS (
  SELECT row_number() OVER () AS line, CAST(date_trunc('week', file_time AT TIME ZONE 'UTC') AS DATE) AS week_start, label, content
  FROM readable WHERE label IN (0, 1)
), occ AS (
  SELECT line, week_start, label, unnest(regexp_extract_all(content, '(?:[^\P{L}\p{Han}]|[\p{M}\p{Nd}])+|[\s\S]')) AS word FROM lines
), weekly AS (
  SELECT week_start, word, count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label = 0) AS n0
  FROM occ WHERE word <> ' ' GROUP BY ALL
), weeks AS (
  SELECT w.week_start, count(*) FILTER (WHERE l.label = 1) AS d1, count(*) FILTER (WHERE l.label = 0) AS d0
  FROM (SELECT DISTINCT week_start FROM lines) w JOIN lines l ON l.week_start < w.week_start
  GROUP BY w.week_start HAVING d1 > 0 AND d0 > 0
), model AS (
  SELECT w.week_start, word, sum(n1) AS n1, sum(n0) AS n0
  FROM weeks w JOIN weekly e ON e.week_start < w.week_start GROUP BY ALL
), totals AS (
  SELECT week_start, count(*) AS v, sum(n1) AS t1, sum(n0) AS t0 FROM model GROUP BY week_start
), sums AS (
  SELECT line, sum(ln((n1 + 1) / (t1 + v))) AS s1, sum(ln((n0 + 1) / (t0 + v))) AS s0
  FROM occ JOIN model USING (week_start, word) JOIN totals USING (week_start) GROUP BY line
), judged AS (
  SELECT week_start, label, d1 + d0 AS training_lines,
         1 / (1 + exp(ln(d0 / (d1 + d0)) + coalesce(s0, 0) - ln(d1 / (d1 + d0)) - coalesce(s1, 0))) > 0.5 AS spam
  FROM lines JOIN weeks USING (week_start) LEFT JOIN sums USING (line)
)
SELECT week_start, CAST(any_value(training_lines) AS BIGINT) AS training_lines,
       count(*) FILTER (WHERE label = 1 AND spam) AS tp, count(*) FILTER (WHERE label = 0 AND spam) AS fp,
       count(*) FILTER (WHERE label = 0 AND NOT spam) AS tn, count(*) FILTER (WHERE label = 1 AND NOT spam) AS fn
FROM judged GROUP BY week_start
