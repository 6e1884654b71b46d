-- Every pending (target, date) with its reason and late rows.
WITH stats AS (SELECT SourceExtractedDate AS d, count(*) AS n, max(LoadedAt) AS m FROM job_app_extract GROUP BY 1),
targets AS (SELECT * FROM (VALUES ('JOB_APP'), ('JOB_OFFR_STAT_TYP'), ('RELOC_POLICY_TYP'), ('DISPOSTN_REASN_TYP'), ('JOB_APP_SRC_REF_TYP'), ('JOB_APP_SUB_SRC_REF_TYP'), ('JOB_APP_SRC_REFRL_TYP'), ('JOB_OFFR_DECLN_REASN_TYP')) AS t(t)),
ctl AS (
  SELECT upper(rtrim(TARGET_TBL_NAME, ' ')) AS t, SRC_FILE_DATE AS d, bool_or(coalesce(REPROCESS_FLAG, 0) = 1) AS flag,
         min(SRC_TBL_LOAD_DATETM) AS rec, bool_or(SRC_TBL_LOAD_DATETM IS NULL) AS recnull
  FROM etl_control WHERE upper(rtrim(SRC_TBL_NAME, ' ')) = 'WDJOBAPPLICATIONEXTRACT' GROUP BY 1, 2
),
p AS (
  SELECT tg.t, s.d, s.n, c.rec, c.recnull,
         CASE WHEN c.t IS NULL THEN 'new' WHEN c.flag THEN 'reprocess'
              WHEN c.recnull OR s.m > c.rec THEN 'late rows' END AS reason
  FROM targets tg JOIN stats s ON TRUE LEFT JOIN ctl c ON c.t = tg.t AND c.d = s.d
)
SELECT p.t AS TARGET_TBL_NAME, p.d AS SRC_FILE_DATE, p.reason AS REASON, CAST(p.n AS BIGINT) AS SRC_TBL_REC_CNT,
       CAST((SELECT count(*) FROM job_app_extract x WHERE x.SourceExtractedDate = p.d
             AND (p.reason = 'new' OR p.rec IS NULL OR p.recnull OR x.LoadedAt > p.rec)) AS BIGINT) AS LATE_ROWS
FROM p WHERE p.reason IS NOT NULL
