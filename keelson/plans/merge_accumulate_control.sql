-- Control table after recording a load of the next JOB_APP batch at 2025-01-01.
WITH pend_stats AS (
  SELECT SourceExtractedDate AS d, count(*) AS n, max(LoadedAt) AS m FROM job_app_extract GROUP BY 1
), pend_ctl AS (
  SELECT SRC_FILE_DATE AS d, bool_or(coalesce(REPROCESS_FLAG, 0) = 1) AS flag,
         min(SRC_TBL_LOAD_DATETM) AS rec, bool_or(SRC_TBL_LOAD_DATETM IS NULL) AS recnull
  FROM etl_control
  WHERE upper(rtrim(TARGET_TBL_NAME, ' ')) = 'JOB_APP' AND upper(rtrim(SRC_TBL_NAME, ' ')) = 'WDJOBAPPLICATIONEXTRACT'
  GROUP BY 1
), batch AS (
  SELECT min(s.d) AS d FROM pend_stats s LEFT JOIN pend_ctl c ON c.d = s.d
  WHERE c.d IS NULL OR c.flag OR c.recnull OR s.m > c.rec
), info AS (
  SELECT d, n, m FROM pend_stats WHERE d = (SELECT d FROM batch)
), hit AS (
  SELECT c.* FROM etl_control c, info i WHERE upper(rtrim(c.TARGET_TBL_NAME, ' ')) = 'JOB_APP'
    AND upper(rtrim(c.SRC_TBL_NAME, ' ')) = 'WDJOBAPPLICATIONEXTRACT' AND c.SRC_FILE_DATE = i.d
)
SELECT c.TARGET_TBL_NAME, c.SRC_TBL_NAME, c.SRC_FILE_DATE,
       CASE WHEN i.d IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE c.TARGET_TBL_LOAD_DATETM END AS TARGET_TBL_LOAD_DATETM,
       CASE WHEN i.d IS NOT NULL THEN i.m ELSE c.SRC_TBL_LOAD_DATETM END AS SRC_TBL_LOAD_DATETM,
       CAST(CASE WHEN i.d IS NOT NULL THEN coalesce(c.SRC_TBL_REC_CNT, 0) + i.n ELSE c.SRC_TBL_REC_CNT END AS BIGINT) AS SRC_TBL_REC_CNT,
       CAST(CASE WHEN i.d IS NOT NULL THEN 0 ELSE c.REPROCESS_FLAG END AS SMALLINT) AS REPROCESS_FLAG,
       CASE WHEN i.d IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE c.ETL_UPDATE_DATETM END AS ETL_UPDATE_DATETM,
       CASE WHEN i.d IS NOT NULL THEN 'keelson_loader' ELSE c.ETL_UPDATE_EMP_LOGIN_NAME END AS ETL_UPDATE_EMP_LOGIN_NAME
FROM etl_control c
LEFT JOIN info i ON upper(rtrim(c.TARGET_TBL_NAME, ' ')) = 'JOB_APP'
  AND upper(rtrim(c.SRC_TBL_NAME, ' ')) = 'WDJOBAPPLICATIONEXTRACT' AND c.SRC_FILE_DATE = i.d
UNION ALL
SELECT 'JOB_APP', 'WDJobApplicationExtract', i.d, TIMESTAMP '2025-01-01 00:00:00', i.m, CAST(i.n AS BIGINT),
       CAST(0 AS SMALLINT), TIMESTAMP '2025-01-01 00:00:00', 'keelson_loader'
FROM info i WHERE NOT EXISTS (SELECT 1 FROM hit)
