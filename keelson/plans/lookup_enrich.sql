-- Seven lookup IDs of every staging row.
SELECT x.SourceExtractedDate, x.LoadedAt, x.ApplicationID,
       m0.id AS JOB_OFFR_STAT_TYP_ID,
       m1.id AS JOB_REQN_RELOC_POLICY_TYP_ID,
       m2.id AS JOB_APP_DISPOSTN_REASN_TYP_ID,
       m3.id AS JOB_APP_SRC_REF_TYP_ID,
       m4.id AS JOB_APP_SUB_SRC_REF_TYP_ID,
       m5.id AS JOB_APP_SRC_REFRL_TYP_ID,
       m6.id AS JOB_OFFR_DECLN_REASN_TYP_ID
FROM job_app_extract x
LEFT JOIN (SELECT upper(rtrim(TYP_NAME, ' ')) AS k, min(TYP_ID) AS id FROM lookup_member WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) = 'JOB_OFFR_STAT_TYP' GROUP BY 1) m0 ON m0.k = upper(coalesce(nullif(trim(x.RARSTATUS, ' '), ''), ''))
LEFT JOIN (SELECT upper(rtrim(TYP_NAME, ' ')) AS k, min(TYP_ID) AS id FROM lookup_member WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) = 'RELOC_POLICY_TYP' GROUP BY 1) m1 ON m1.k = upper(coalesce(nullif(trim(x.RelocationPolicy, ' '), ''), ''))
LEFT JOIN (SELECT upper(rtrim(TYP_NAME, ' ')) AS k, min(TYP_ID) AS id FROM lookup_member WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) = 'DISPOSTN_REASN_TYP' GROUP BY 1) m2 ON m2.k = upper(coalesce(nullif(trim(x.DispositionReason, ' '), ''), ''))
LEFT JOIN (SELECT upper(rtrim(TYP_NAME, ' ')) AS k, min(TYP_ID) AS id FROM lookup_member WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) = 'JOB_APP_SRC_REF_TYP' GROUP BY 1) m3 ON m3.k = upper(coalesce(nullif(trim(x.SourceReferenceType, ' '), ''), ''))
LEFT JOIN (SELECT upper(rtrim(TYP_NAME, ' ')) AS k, min(TYP_ID) AS id FROM lookup_member WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) = 'JOB_APP_SUB_SRC_REF_TYP' GROUP BY 1) m4 ON m4.k = upper(coalesce(nullif(trim(x.SourceReferringValue, ' '), ''), ''))
LEFT JOIN (SELECT upper(rtrim(TYP_NAME, ' ')) AS k, min(TYP_ID) AS id FROM lookup_member WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) = 'JOB_APP_SRC_REFRL_TYP' GROUP BY 1) m5 ON m5.k = upper(coalesce(nullif(trim(x.SrcAvenueType, ' '), ''), ''))
LEFT JOIN (SELECT upper(rtrim(TYP_NAME, ' ')) AS k, min(TYP_ID) AS id FROM lookup_member WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) = 'JOB_OFFR_DECLN_REASN_TYP' GROUP BY 1) m6 ON m6.k = upper(coalesce(nullif(trim(x.OfferDeclineReason, ' '), ''), ''))
