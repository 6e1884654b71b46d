WITH seen AS (
    SELECT upper(substr(trim(ApplicationID, ' '), 1, 510)) AS k, SourceExtractedDate AS day, LoadedAt,
           nullif(upper(trim(RARSTATUS, ' ' || chr(160))), '') AS status
    FROM job_app_extract WHERE trim(ApplicationID, ' ') <> ''
), latest AS (
    SELECT k, day, min(status) AS status FROM seen s
    WHERE LoadedAt = (SELECT max(LoadedAt) FROM seen x WHERE x.k = s.k AND x.day = s.day)
    GROUP BY k, day
), days AS (SELECT DISTINCT SourceExtractedDate AS day FROM job_app_extract),
filled AS (
    SELECT k.k, d.day, last_value(l.status IGNORE NULLS) OVER (PARTITION BY k.k ORDER BY d.day) AS status
    FROM (SELECT DISTINCT k FROM seen) k CROSS JOIN days d LEFT JOIN latest l ON l.k = k.k AND l.day = d.day
), moves AS (
    SELECT day, lag(status) OVER (PARTITION BY k ORDER BY day) AS before, status FROM filled
)
SELECT day AS SourceExtractedDate, before AS FROM_STATUS, status AS TO_STATUS, count(*) AS APPLICATIONS
FROM moves WHERE status IS NOT NULL GROUP BY ALL
