-- Oldest date pending for JOB_APP with its row count and latest load time.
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
)
SELECT 'JOB_APP' AS TARGET_TBL_NAME, s.d AS SRC_FILE_DATE, CAST(s.n AS BIGINT) AS SRC_TBL_REC_CNT, s.m AS SRC_TBL_LOAD_DATETM
FROM pend_stats s WHERE s.d = (SELECT d FROM batch)
