-- New members numbered above each lookup's largest ID in name-key order.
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
), names AS (
  SELECT 'JOB_OFFR_STAT_TYP' AS LOOKUP_TBL_NAME, nullif(trim(RARSTATUS, ' '), '') AS NAME, SourceExtractedDate FROM job_app_extract WHERE SourceExtractedDate = (SELECT d FROM batch)
  UNION ALL SELECT 'RELOC_POLICY_TYP' AS LOOKUP_TBL_NAME, nullif(trim(RelocationPolicy, ' '), '') AS NAME, SourceExtractedDate FROM job_app_extract WHERE SourceExtractedDate = (SELECT d FROM batch)
  UNION ALL SELECT 'DISPOSTN_REASN_TYP' AS LOOKUP_TBL_NAME, nullif(trim(DispositionReason, ' '), '') AS NAME, SourceExtractedDate FROM job_app_extract WHERE SourceExtractedDate = (SELECT d FROM batch)
  UNION ALL SELECT 'JOB_APP_SRC_REF_TYP' AS LOOKUP_TBL_NAME, nullif(trim(SourceReferenceType, ' '), '') AS NAME, SourceExtractedDate FROM job_app_extract WHERE SourceExtractedDate = (SELECT d FROM batch)
  UNION ALL SELECT 'JOB_APP_SUB_SRC_REF_TYP' AS LOOKUP_TBL_NAME, nullif(trim(SourceReferringValue, ' '), '') AS NAME, SourceExtractedDate FROM job_app_extract WHERE SourceExtractedDate = (SELECT d FROM batch)
  UNION ALL SELECT 'JOB_APP_SRC_REFRL_TYP' AS LOOKUP_TBL_NAME, nullif(trim(SrcAvenueType, ' '), '') AS NAME, SourceExtractedDate FROM job_app_extract WHERE SourceExtractedDate = (SELECT d FROM batch)
  UNION ALL SELECT 'JOB_OFFR_DECLN_REASN_TYP' AS LOOKUP_TBL_NAME, nullif(trim(OfferDeclineReason, ' '), '') AS NAME, SourceExtractedDate FROM job_app_extract WHERE SourceExtractedDate = (SELECT d FROM batch)
), keys AS (
  SELECT DISTINCT LOOKUP_TBL_NAME, upper(rtrim(NAME, ' ')) AS NAME_KEY FROM names WHERE NAME IS NOT NULL
), new AS (
  SELECT k.* FROM keys k WHERE NOT EXISTS (SELECT 1 FROM lookup_member m
    WHERE upper(rtrim(m.LOOKUP_TBL_NAME, ' ')) = k.LOOKUP_TBL_NAME AND upper(rtrim(m.TYP_NAME, ' ')) = k.NAME_KEY)
), mx AS (SELECT upper(rtrim(LOOKUP_TBL_NAME, ' ')) AS l, max(TYP_ID) AS m FROM lookup_member GROUP BY 1)
SELECT n.LOOKUP_TBL_NAME, n.NAME_KEY,
       CAST(coalesce(mx.m, 0) + row_number() OVER (PARTITION BY n.LOOKUP_TBL_NAME ORDER BY n.NAME_KEY) AS INTEGER) AS TYP_ID
FROM new n LEFT JOIN mx ON mx.l = n.LOOKUP_TBL_NAME
