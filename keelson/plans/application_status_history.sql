-- First and last extract date of each application's status.
WITH k AS (
  SELECT upper(substring(nullif(trim(ApplicationID, ' '), ''), 1, 510)) AS app, SourceExtractedDate AS d, LoadedAt, upper(rtrim(nullif(trim(RARSTATUS, ' '), ''), ' ')) AS st FROM job_app_extract
), l AS (
  SELECT k.* FROM k JOIN (SELECT app, d, max(LoadedAt) AS m FROM k WHERE app IS NOT NULL GROUP BY 1, 2) x
    ON x.app = k.app AND x.d = k.d AND x.m = k.LoadedAt
)
SELECT app AS APP_KEY, st AS STATUS, min(d) AS FIRST_SEEN, max(d) AS LAST_SEEN, CAST(count(DISTINCT d) AS BIGINT) AS EXTRACTS
FROM l WHERE st IS NOT NULL GROUP BY 1, 2
