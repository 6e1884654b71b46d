-- Lookup IDs in job_app that no member of their lookup has.
WITH ids AS (
  SELECT 'JOB_OFFR_STAT_TYP_ID' AS ID_COLUMN, 'JOB_OFFR_STAT_TYP' AS LOOKUP_TBL_NAME, CAST(JOB_OFFR_STAT_TYP_ID AS INTEGER) AS TYP_ID FROM job_app WHERE JOB_OFFR_STAT_TYP_ID IS NOT NULL
  UNION ALL SELECT 'JOB_REQN_RELOC_POLICY_TYP_ID' AS ID_COLUMN, 'RELOC_POLICY_TYP' AS LOOKUP_TBL_NAME, CAST(JOB_REQN_RELOC_POLICY_TYP_ID AS INTEGER) AS TYP_ID FROM job_app WHERE JOB_REQN_RELOC_POLICY_TYP_ID IS NOT NULL
  UNION ALL SELECT 'JOB_APP_DISPOSTN_REASN_TYP_ID' AS ID_COLUMN, 'DISPOSTN_REASN_TYP' AS LOOKUP_TBL_NAME, CAST(JOB_APP_DISPOSTN_REASN_TYP_ID AS INTEGER) AS TYP_ID FROM job_app WHERE JOB_APP_DISPOSTN_REASN_TYP_ID IS NOT NULL
  UNION ALL SELECT 'JOB_APP_SRC_REF_TYP_ID' AS ID_COLUMN, 'JOB_APP_SRC_REF_TYP' AS LOOKUP_TBL_NAME, CAST(JOB_APP_SRC_REF_TYP_ID AS INTEGER) AS TYP_ID FROM job_app WHERE JOB_APP_SRC_REF_TYP_ID IS NOT NULL
  UNION ALL SELECT 'JOB_APP_SUB_SRC_REF_TYP_ID' AS ID_COLUMN, 'JOB_APP_SUB_SRC_REF_TYP' AS LOOKUP_TBL_NAME, CAST(JOB_APP_SUB_SRC_REF_TYP_ID AS INTEGER) AS TYP_ID FROM job_app WHERE JOB_APP_SUB_SRC_REF_TYP_ID IS NOT NULL
  UNION ALL SELECT 'JOB_APP_SRC_REFRL_TYP_ID' AS ID_COLUMN, 'JOB_APP_SRC_REFRL_TYP' AS LOOKUP_TBL_NAME, CAST(JOB_APP_SRC_REFRL_TYP_ID AS INTEGER) AS TYP_ID FROM job_app WHERE JOB_APP_SRC_REFRL_TYP_ID IS NOT NULL
  UNION ALL SELECT 'JOB_OFFR_DECLN_REASN_TYP_ID' AS ID_COLUMN, 'JOB_OFFR_DECLN_REASN_TYP' AS LOOKUP_TBL_NAME, CAST(JOB_OFFR_DECLN_REASN_TYP_ID AS INTEGER) AS TYP_ID FROM job_app WHERE JOB_OFFR_DECLN_REASN_TYP_ID IS NOT NULL

)
SELECT ID_COLUMN, LOOKUP_TBL_NAME, TYP_ID, CAST(count(*) AS BIGINT) AS ROW_COUNT FROM ids i
WHERE NOT EXISTS (SELECT 1 FROM lookup_member m WHERE upper(rtrim(m.LOOKUP_TBL_NAME, ' ')) = i.LOOKUP_TBL_NAME AND m.TYP_ID = i.TYP_ID)
GROUP BY 1, 2, 3
