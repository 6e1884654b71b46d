-- Keys of the next pending batch with different rows at their latest load time.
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
), r AS (
  SELECT *, upper(substring(nullif(trim(ApplicationID, ' '), ''), 1, 510)) AS k FROM job_app_extract WHERE SourceExtractedDate = (SELECT d FROM batch)
), d AS (SELECT DISTINCT * FROM r WHERE k IS NOT NULL),
lt AS (SELECT k, max(LoadedAt) AS latest FROM d GROUP BY k)
SELECT d.k AS KEY_FOLDED, CAST(count(*) AS BIGINT) AS DISTINCT_ROWS,
       CAST((SELECT count(*) FROM r WHERE r.k = d.k) AS BIGINT) AS ROW_COUNT
FROM d JOIN lt ON lt.k = d.k AND d.LoadedAt = lt.latest
GROUP BY d.k HAVING count(*) > 1
