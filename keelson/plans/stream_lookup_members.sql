-- All members of the seven lookups after every name of the extract was added
-- (the whole extract arrives in one micro-batch, so new IDs follow name-key order).
WITH names AS (
  SELECT 'JOB_OFFR_STAT_TYP' AS l, nullif(trim(RARSTATUS, ' '), '') AS name FROM job_app_extract
  UNION ALL SELECT 'RELOC_POLICY_TYP' AS l, nullif(trim(RelocationPolicy, ' '), '') AS name FROM job_app_extract
  UNION ALL SELECT 'DISPOSTN_REASN_TYP' AS l, nullif(trim(DispositionReason, ' '), '') AS name FROM job_app_extract
  UNION ALL SELECT 'JOB_APP_SRC_REF_TYP' AS l, nullif(trim(SourceReferenceType, ' '), '') AS name FROM job_app_extract
  UNION ALL SELECT 'JOB_APP_SUB_SRC_REF_TYP' AS l, nullif(trim(SourceReferringValue, ' '), '') AS name FROM job_app_extract
  UNION ALL SELECT 'JOB_APP_SRC_REFRL_TYP' AS l, nullif(trim(SrcAvenueType, ' '), '') AS name FROM job_app_extract
  UNION ALL SELECT 'JOB_OFFR_DECLN_REASN_TYP' AS l, nullif(trim(OfferDeclineReason, ' '), '') AS name FROM job_app_extract
), keys AS (
  SELECT l, upper(rtrim(name, ' ')) AS k, min(name) AS name FROM names WHERE name IS NOT NULL GROUP BY 1, 2
), existing AS (
  SELECT upper(rtrim(LOOKUP_TBL_NAME, ' ')) AS l, * FROM lookup_member WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) IN ('JOB_OFFR_STAT_TYP', 'RELOC_POLICY_TYP', 'DISPOSTN_REASN_TYP', 'JOB_APP_SRC_REF_TYP', 'JOB_APP_SUB_SRC_REF_TYP', 'JOB_APP_SRC_REFRL_TYP', 'JOB_OFFR_DECLN_REASN_TYP')
), new AS (
  SELECT k.* FROM keys k WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.l = k.l AND upper(rtrim(e.TYP_NAME, ' ')) = k.k)
), mx AS (SELECT l, max(TYP_ID) AS m FROM existing GROUP BY 1)
SELECT LOOKUP_TBL_NAME, upper(rtrim(TYP_NAME, ' ')) AS NAME_KEY, TYP_ID, TYP_NAME, ETL_CREATE_DATETM, ETL_CREATE_EMP_LOGIN_NAME,
       ETL_UPDATE_DATETM, ETL_UPDATE_EMP_LOGIN_NAME
FROM existing
UNION ALL
SELECT n.l, n.k, CAST(coalesce(mx.m, 0) + row_number() OVER (PARTITION BY n.l ORDER BY n.k) AS INTEGER), n.name,
       TIMESTAMP '2025-01-01 00:00:00', 'keelson_loader', TIMESTAMP '2025-01-01 00:00:00', 'keelson_loader'
FROM new n LEFT JOIN mx ON mx.l = n.l
