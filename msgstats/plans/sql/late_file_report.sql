-- Delivered files that arrived a day or more after the date in their path.
WITH files AS (
  SELECT file_name, min(file_time) AS file_time, count(*) AS lines FROM sms_lines GROUP BY file_name
), dated AS (
  SELECT file_name,
         nullif(regexp_extract(file_name, '(?:^|/)inbox/([^/]+)/', 1), '') AS carrier,
         TRY_CAST(regexp_extract(file_name, '/(\d{4})/(\d{2})/(\d{2})/', 1) || '-' ||
                  regexp_extract(file_name, '/(\d{4})/(\d{2})/(\d{2})/', 2) || '-' ||
                  regexp_extract(file_name, '/(\d{4})/(\d{2})/(\d{2})/', 3) AS DATE) AS path_date,
         file_time, lines
  FROM files
)
SELECT file_name, carrier, path_date, file_time,
       CAST(CAST(timezone('UTC', file_time) AS DATE) - path_date AS INTEGER) AS delay_days,
       CAST(lines AS BIGINT) AS lines
FROM dated
WHERE CAST(timezone('UTC', file_time) AS DATE) - path_date >= 1
