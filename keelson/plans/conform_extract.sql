-- The next pending batch typed into the 39 application columns
-- (the given registry resolves Workday / Not Applicable to (1, 1)).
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
SELECT substring(nullif(trim(x.ApplicationID, ' '), ''), 1, 510) AS JOB_APP_ID,
       CAST(1 AS SMALLINT) AS JOB_APP_SRC_SYS_ID,
       CAST(1 AS SMALLINT) AS JOB_APP_SUB_SRC_SYS_ID,
       substring(nullif(trim(x.CandidateID, ' '), ''), 1, 510) AS CAND_ID,
       substring(nullif(trim(x.ReqID, ' '), ''), 1, 100) AS JOB_REQN_ID,
       substring(nullif(trim(x.JobProfileID, ' '), ''), 1, 50) AS JOB_CODE,
       CASE WHEN regexp_matches(nullif(trim(x.CreatedDateTime, ' '), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN CAST(try_strptime(substring(nullif(trim(x.CreatedDateTime, ' '), ''), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(nullif(trim(x.CreatedDateTime, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(nullif(trim(x.CreatedDateTime, ' '), ''), '%m/%d/%Y') AS DATE) WHEN regexp_matches(nullif(trim(x.CreatedDateTime, ' '), ''), '^[0-9]{8}$') THEN CAST(try_strptime(nullif(trim(x.CreatedDateTime, ' '), ''), '%Y%m%d') AS DATE) END AS JOB_APP_CREATE_DATE,
       CASE WHEN regexp_matches(nullif(trim(x.ModifiedDateTime, ' '), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN CAST(try_strptime(substring(nullif(trim(x.ModifiedDateTime, ' '), ''), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(nullif(trim(x.ModifiedDateTime, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(nullif(trim(x.ModifiedDateTime, ' '), ''), '%m/%d/%Y') AS DATE) WHEN regexp_matches(nullif(trim(x.ModifiedDateTime, ' '), ''), '^[0-9]{8}$') THEN CAST(try_strptime(nullif(trim(x.ModifiedDateTime, ' '), ''), '%Y%m%d') AS DATE) END AS JOB_APP_UPDATE_DATE,
       CASE WHEN regexp_matches(nullif(trim(x.OfferSentDate, ' '), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN CAST(try_strptime(substring(nullif(trim(x.OfferSentDate, ' '), ''), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(nullif(trim(x.OfferSentDate, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(nullif(trim(x.OfferSentDate, ' '), ''), '%m/%d/%Y') AS DATE) WHEN regexp_matches(nullif(trim(x.OfferSentDate, ' '), ''), '^[0-9]{8}$') THEN CAST(try_strptime(nullif(trim(x.OfferSentDate, ' '), ''), '%Y%m%d') AS DATE) END AS JOB_OFFR_SENT_DATE,
       CASE WHEN regexp_matches(nullif(trim(x.OfferExtendedDate, ' '), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN CAST(try_strptime(substring(nullif(trim(x.OfferExtendedDate, ' '), ''), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(nullif(trim(x.OfferExtendedDate, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(nullif(trim(x.OfferExtendedDate, ' '), ''), '%m/%d/%Y') AS DATE) WHEN regexp_matches(nullif(trim(x.OfferExtendedDate, ' '), ''), '^[0-9]{8}$') THEN CAST(try_strptime(nullif(trim(x.OfferExtendedDate, ' '), ''), '%Y%m%d') AS DATE) END AS JOB_OFFR_EXTEND_DATE,
       CASE WHEN regexp_matches(nullif(trim(x.OfferAcceptDate, ' '), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN CAST(try_strptime(substring(nullif(trim(x.OfferAcceptDate, ' '), ''), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(nullif(trim(x.OfferAcceptDate, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(nullif(trim(x.OfferAcceptDate, ' '), ''), '%m/%d/%Y') AS DATE) WHEN regexp_matches(nullif(trim(x.OfferAcceptDate, ' '), ''), '^[0-9]{8}$') THEN CAST(try_strptime(nullif(trim(x.OfferAcceptDate, ' '), ''), '%Y%m%d') AS DATE) END AS JOB_OFFR_ACCPT_DATE,
       CASE WHEN regexp_matches(nullif(trim(x.OfferDeclineDate, ' '), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN CAST(try_strptime(substring(nullif(trim(x.OfferDeclineDate, ' '), ''), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(nullif(trim(x.OfferDeclineDate, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(nullif(trim(x.OfferDeclineDate, ' '), ''), '%m/%d/%Y') AS DATE) WHEN regexp_matches(nullif(trim(x.OfferDeclineDate, ' '), ''), '^[0-9]{8}$') THEN CAST(try_strptime(nullif(trim(x.OfferDeclineDate, ' '), ''), '%Y%m%d') AS DATE) END AS JOB_OFFR_DECLN_DATE,
       CASE WHEN regexp_matches(nullif(trim(x.DateRescinded, ' '), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN CAST(try_strptime(substring(nullif(trim(x.DateRescinded, ' '), ''), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(nullif(trim(x.DateRescinded, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(nullif(trim(x.DateRescinded, ' '), ''), '%m/%d/%Y') AS DATE) WHEN regexp_matches(nullif(trim(x.DateRescinded, ' '), ''), '^[0-9]{8}$') THEN CAST(try_strptime(nullif(trim(x.DateRescinded, ' '), ''), '%Y%m%d') AS DATE) END AS JOB_OFFR_RESCIND_DATE,
       CASE WHEN regexp_matches(nullif(trim(x.ExpectedStartDate, ' '), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN CAST(try_strptime(substring(nullif(trim(x.ExpectedStartDate, ' '), ''), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(nullif(trim(x.ExpectedStartDate, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(nullif(trim(x.ExpectedStartDate, ' '), ''), '%m/%d/%Y') AS DATE) WHEN regexp_matches(nullif(trim(x.ExpectedStartDate, ' '), ''), '^[0-9]{8}$') THEN CAST(try_strptime(nullif(trim(x.ExpectedStartDate, ' '), ''), '%Y%m%d') AS DATE) END AS EXPECT_START_DATE,
       CASE WHEN regexp_matches(nullif(trim(x.ReportsToManager, ' '), ''), '\(([0-9]+)\)$') THEN regexp_extract(nullif(trim(x.ReportsToManager, ' '), ''), '\(([0-9]+)\)$', 1) WHEN regexp_matches(nullif(trim(x.ReportsToManager, ' '), ''), '^[0-9]+$') THEN nullif(trim(x.ReportsToManager, ' '), '') END AS MGR_EMP_ID,
       CASE WHEN regexp_matches(nullif(trim(x.ReferredBy, ' '), ''), '\(([0-9]+)\)$') THEN regexp_extract(nullif(trim(x.ReferredBy, ' '), ''), '\(([0-9]+)\)$', 1) WHEN regexp_matches(nullif(trim(x.ReferredBy, ' '), ''), '^[0-9]+$') THEN nullif(trim(x.ReferredBy, ' '), '') END AS REFRL_EMP_ID,
       m0.id AS JOB_OFFR_STAT_TYP_ID,
       m1.id AS JOB_REQN_RELOC_POLICY_TYP_ID,
       m2.id AS JOB_APP_DISPOSTN_REASN_TYP_ID,
       m3.id AS JOB_APP_SRC_REF_TYP_ID,
       m4.id AS JOB_APP_SUB_SRC_REF_TYP_ID,
       m5.id AS JOB_APP_SRC_REFRL_TYP_ID,
       m6.id AS JOB_OFFR_DECLN_REASN_TYP_ID,
       CASE WHEN nullif(trim(x.SalaryCurrencyCode, ' '), '') IS NOT NULL THEN rpad(nullif(trim(x.SalaryCurrencyCode, ' '), ''), 3, ' ') END AS JOB_REQN_SAL_CURRN_CODE,
       CASE WHEN nullif(trim(x.OfferCurrency, ' '), '') IS NOT NULL THEN rpad(nullif(trim(x.OfferCurrency, ' '), ''), 3, ' ') END AS JOB_OFFR_SAL_CURRN_CODE,
       CAST(CASE WHEN upper(nullif(trim(x.EUWorkEligibility, ' '), '')) IN ('YES','TRUE') THEN 1 WHEN upper(nullif(trim(x.EUWorkEligibility, ' '), '')) IN ('NO','FALSE') THEN 0 END AS SMALLINT) AS EU_WRK_ELIG_FLAG,
       CAST(CASE WHEN upper(nullif(trim(x.ImmigrationRequired, ' '), '')) IN ('YES','TRUE') THEN 1 WHEN upper(nullif(trim(x.ImmigrationRequired, ' '), '')) IN ('NO','FALSE') THEN 0 END AS SMALLINT) AS IMMI_REQ_FLAG,
       CAST(CASE WHEN upper(nullif(trim(x.ReachedHiringManagerReviewFlag, ' '), '')) IN ('YES','TRUE') THEN 1 WHEN upper(nullif(trim(x.ReachedHiringManagerReviewFlag, ' '), '')) IN ('NO','FALSE') THEN 0 END AS SMALLINT) AS REACH_MGR_REVIEW_FLAG,
       CAST(CASE WHEN upper(nullif(trim(x.ReachedHiringManagerScreenFlag, ' '), '')) IN ('YES','TRUE') THEN 1 WHEN upper(nullif(trim(x.ReachedHiringManagerScreenFlag, ' '), '')) IN ('NO','FALSE') THEN 0 END AS SMALLINT) AS REACH_MGR_SCREEN_FLAG,
       CAST(CASE WHEN upper(nullif(trim(x.ReachedRecruiterScreenFlag, ' '), '')) IN ('YES','TRUE') THEN 1 WHEN upper(nullif(trim(x.ReachedRecruiterScreenFlag, ' '), '')) IN ('NO','FALSE') THEN 0 END AS SMALLINT) AS REACH_RECRUIT_SCREEN_FLAG,
       CASE WHEN regexp_matches(nullif(trim(x.SrcAvenueValue, ' '), ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(trim(x.SrcAvenueValue, ' '), '') AS SMALLINT) END AS REFRL_FLAG,
       CAST(CASE WHEN upper(nullif(trim(x.RelocationRequired, ' '), '')) IN ('YES','TRUE') THEN 1 WHEN upper(nullif(trim(x.RelocationRequired, ' '), '')) IN ('NO','FALSE') THEN 0 END AS SMALLINT) AS RELOC_REQ_FLAG,
       CASE WHEN regexp_matches(nullif(trim(x.OfferOptions, ' '), ''), '^[+-]?[0-9]+$') THEN TRY_CAST(nullif(trim(x.OfferOptions, ' '), '') AS INTEGER) END AS JOB_OFFR_STOCK_OPTN_CNT,
       CASE WHEN regexp_matches(nullif(trim(x.OfferBase, ' '), ''), '^[+-]?[0-9]{1,15}(\.[0-9]+)?$') THEN TRY_CAST(nullif(trim(x.OfferBase, ' '), '') AS DECIMAL(19,4)) END AS JOB_OFFR_BASE_AMT_LOCAL,
       CASE WHEN regexp_matches(nullif(trim(x.OfferBonus, ' '), ''), '^[+-]?[0-9]{1,15}(\.[0-9]+)?$') THEN TRY_CAST(nullif(trim(x.OfferBonus, ' '), '') AS DECIMAL(19,4)) END AS JOB_OFFR_BONUS_AMT_LOCAL,
       CASE WHEN regexp_matches(nullif(trim(x.OfferSigningBonus, ' '), ''), '^[+-]?[0-9]{1,15}(\.[0-9]+)?$') THEN TRY_CAST(nullif(trim(x.OfferSigningBonus, ' '), '') AS DECIMAL(19,4)) END AS JOB_OFFR_SIGN_BONUS_AMT_LOCAL,
       CAST(CASE WHEN abs((CASE WHEN regexp_matches(replace(regexp_replace(nullif(trim(x.AllowanceAmount1, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(nullif(trim(x.AllowanceAmount1, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', '') AS DECIMAL(38,4)) END)) <= 922337203685477.5807 THEN (CASE WHEN regexp_matches(replace(regexp_replace(nullif(trim(x.AllowanceAmount1, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(nullif(trim(x.AllowanceAmount1, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', '') AS DECIMAL(38,4)) END) END AS DECIMAL(19,4)) AS ALW_1_AMT_LOCAL,
       CAST(CASE WHEN abs((CASE WHEN regexp_matches(replace(regexp_replace(nullif(trim(x.AllowanceAmount2, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(nullif(trim(x.AllowanceAmount2, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', '') AS DECIMAL(38,4)) END)) <= 922337203685477.5807 THEN (CASE WHEN regexp_matches(replace(regexp_replace(nullif(trim(x.AllowanceAmount2, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(nullif(trim(x.AllowanceAmount2, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', '') AS DECIMAL(38,4)) END) END AS DECIMAL(19,4)) AS ALW_2_AMT_LOCAL,
       CAST(CASE WHEN abs((CASE WHEN regexp_matches(replace(regexp_replace(nullif(trim(x.AllowanceAmount3, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(nullif(trim(x.AllowanceAmount3, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', '') AS DECIMAL(38,4)) END)) <= 922337203685477.5807 THEN (CASE WHEN regexp_matches(replace(regexp_replace(nullif(trim(x.AllowanceAmount3, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(nullif(trim(x.AllowanceAmount3, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', '') AS DECIMAL(38,4)) END) END AS DECIMAL(19,4)) AS ALW_3_AMT_LOCAL
FROM job_app_extract x
LEFT JOIN (SELECT upper(rtrim(TYP_NAME, ' ')) AS k, min(TYP_ID) AS id FROM lookup_member WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) = 'JOB_OFFR_STAT_TYP' GROUP BY 1) m0 ON m0.k = upper(coalesce(nullif(trim(x.RARSTATUS, ' '), ''), ''))
LEFT JOIN (SELECT upper(rtrim(TYP_NAME, ' ')) AS k, min(TYP_ID) AS id FROM lookup_member WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) = 'RELOC_POLICY_TYP' GROUP BY 1) m1 ON m1.k = upper(coalesce(nullif(trim(x.RelocationPolicy, ' '), ''), ''))
LEFT JOIN (SELECT upper(rtrim(TYP_NAME, ' ')) AS k, min(TYP_ID) AS id FROM lookup_member WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) = 'DISPOSTN_REASN_TYP' GROUP BY 1) m2 ON m2.k = upper(coalesce(nullif(trim(x.DispositionReason, ' '), ''), ''))
LEFT JOIN (SELECT upper(rtrim(TYP_NAME, ' ')) AS k, min(TYP_ID) AS id FROM lookup_member WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) = 'JOB_APP_SRC_REF_TYP' GROUP BY 1) m3 ON m3.k = upper(coalesce(nullif(trim(x.SourceReferenceType, ' '), ''), ''))
LEFT JOIN (SELECT upper(rtrim(TYP_NAME, ' ')) AS k, min(TYP_ID) AS id FROM lookup_member WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) = 'JOB_APP_SUB_SRC_REF_TYP' GROUP BY 1) m4 ON m4.k = upper(coalesce(nullif(trim(x.SourceReferringValue, ' '), ''), ''))
LEFT JOIN (SELECT upper(rtrim(TYP_NAME, ' ')) AS k, min(TYP_ID) AS id FROM lookup_member WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) = 'JOB_APP_SRC_REFRL_TYP' GROUP BY 1) m5 ON m5.k = upper(coalesce(nullif(trim(x.SrcAvenueType, ' '), ''), ''))
LEFT JOIN (SELECT upper(rtrim(TYP_NAME, ' ')) AS k, min(TYP_ID) AS id FROM lookup_member WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) = 'JOB_OFFR_DECLN_REASN_TYP' GROUP BY 1) m6 ON m6.k = upper(coalesce(nullif(trim(x.OfferDeclineReason, ' '), ''), ''))
WHERE x.SourceExtractedDate = (SELECT d FROM batch)
