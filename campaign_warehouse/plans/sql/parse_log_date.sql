WITH t AS (SELECT source_file, line_no, day_text, trim(day_text) AS s FROM delivery_rows),
parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN [s[1:4], s[6:7], s[9:10], '0', '0', '0']
         WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN [s[1:4], s[6:7], s[9:10], s[12:13], s[15:16], s[18:19]]
         WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           THEN [split_part(s, '/', 3), split_part(s, '/', 1), split_part(s, '/', 2), '0', '0', '0']
    END AS p
  FROM t),
d AS (
  SELECT *, try_cast(printf('%04d-%02d-%02d', CAST(p[1] AS INT), CAST(p[2] AS INT), CAST(p[3] AS INT)) AS DATE) AS dt
  FROM parts)
SELECT source_file, line_no, day_text,
       CASE WHEN dt IS NOT NULL AND CAST(p[4] AS INT) < 24 AND CAST(p[5] AS INT) < 60 AND CAST(p[6] AS INT) < 60
            THEN CAST(date_diff('day', DATE '1970-01-01', dt) AS BIGINT) * 86400
                 + CAST(p[4] AS BIGINT) * 3600 + CAST(p[5] AS BIGINT) * 60 + CAST(p[6] AS BIGINT) END AS log_date
FROM d
