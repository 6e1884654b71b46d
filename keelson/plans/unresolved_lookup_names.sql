-- Staging names matching no member of their lookup.
WITH names AS (
  SELECT 'JOB_OFFR_STAT_TYP' AS l, upper(coalesce(nullif(trim(RARSTATUS, ' '), ''), '')) AS k, SourceExtractedDate FROM job_app_extract
  UNION ALL SELECT 'RELOC_POLICY_TYP' AS l, upper(coalesce(nullif(trim(RelocationPolicy, ' '), ''), '')) AS k, SourceExtractedDate FROM job_app_extract
  UNION ALL SELECT 'DISPOSTN_REASN_TYP' AS l, upper(coalesce(nullif(trim(DispositionReason, ' '), ''), '')) AS k, SourceExtractedDate FROM job_app_extract
  UNION ALL SELECT 'JOB_APP_SRC_REF_TYP' AS l, upper(coalesce(nullif(trim(SourceReferenceType, ' '), ''), '')) AS k, SourceExtractedDate FROM job_app_extract
  UNION ALL SELECT 'JOB_APP_SUB_SRC_REF_TYP' AS l, upper(coalesce(nullif(trim(SourceReferringValue, ' '), ''), '')) AS k, SourceExtractedDate FROM job_app_extract
  UNION ALL SELECT 'JOB_APP_SRC_REFRL_TYP' AS l, upper(coalesce(nullif(trim(SrcAvenueType, ' '), ''), '')) AS k, SourceExtractedDate FROM job_app_extract
  UNION ALL SELECT 'JOB_OFFR_DECLN_REASN_TYP' AS l, upper(coalesce(nullif(trim(OfferDeclineReason, ' '), ''), '')) AS k, SourceExtractedDate FROM job_app_extract

)
SELECT l AS LOOKUP_TBL_NAME, k AS NAME_KEY, CAST(count(*) AS BIGINT) AS ROW_COUNT,
       CAST(count(DISTINCT SourceExtractedDate) AS BIGINT) AS DATES
FROM names n
WHERE NOT EXISTS (SELECT 1 FROM lookup_member m WHERE upper(rtrim(m.LOOKUP_TBL_NAME, ' ')) = n.l
                  AND upper(rtrim(m.TYP_NAME, ' ')) = n.k)
GROUP BY 1, 2
