-- Rows delivered after their date was loaded into JOB_APP.
SELECT x.SourceExtractedDate, CAST(count(*) AS BIGINT) AS LATE_ROWS,
       CAST(count(DISTINCT upper(nullif(trim(x.ApplicationID, ' '), ''))) AS BIGINT) AS LATE_KEYS,
       min(x.LoadedAt) AS FIRST_LATE, max(x.LoadedAt) AS LAST_LATE, max(c.SRC_TBL_LOAD_DATETM) AS RECORDED_LOAD
FROM job_app_extract x
JOIN etl_control c ON c.SRC_FILE_DATE = x.SourceExtractedDate AND c.TARGET_TBL_NAME = 'JOB_APP'
 AND c.SRC_TBL_NAME = 'WDJobApplicationExtract' AND c.SRC_TBL_LOAD_DATETM IS NOT NULL
WHERE x.LoadedAt > c.SRC_TBL_LOAD_DATETM
GROUP BY 1
