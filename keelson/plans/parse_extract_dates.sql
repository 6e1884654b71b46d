-- Dates of the next pending batch (the batch is valid, so nothing fails).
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
SELECT SourceExtractedDate, LoadedAt, ApplicationID,
       CASE WHEN regexp_matches(nullif(trim(CreatedDateTime, ' '), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN CAST(try_strptime(substring(nullif(trim(CreatedDateTime, ' '), ''), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(nullif(trim(CreatedDateTime, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(nullif(trim(CreatedDateTime, ' '), ''), '%m/%d/%Y') AS DATE) WHEN regexp_matches(nullif(trim(CreatedDateTime, ' '), ''), '^[0-9]{8}$') THEN CAST(try_strptime(nullif(trim(CreatedDateTime, ' '), ''), '%Y%m%d') AS DATE) END AS JOB_APP_CREATE_DATE,
       CASE WHEN regexp_matches(nullif(trim(ModifiedDateTime, ' '), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN CAST(try_strptime(substring(nullif(trim(ModifiedDateTime, ' '), ''), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(nullif(trim(ModifiedDateTime, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(nullif(trim(ModifiedDateTime, ' '), ''), '%m/%d/%Y') AS DATE) WHEN regexp_matches(nullif(trim(ModifiedDateTime, ' '), ''), '^[0-9]{8}$') THEN CAST(try_strptime(nullif(trim(ModifiedDateTime, ' '), ''), '%Y%m%d') AS DATE) END AS JOB_APP_UPDATE_DATE,
       CASE WHEN regexp_matches(nullif(trim(OfferSentDate, ' '), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN CAST(try_strptime(substring(nullif(trim(OfferSentDate, ' '), ''), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(nullif(trim(OfferSentDate, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(nullif(trim(OfferSentDate, ' '), ''), '%m/%d/%Y') AS DATE) WHEN regexp_matches(nullif(trim(OfferSentDate, ' '), ''), '^[0-9]{8}$') THEN CAST(try_strptime(nullif(trim(OfferSentDate, ' '), ''), '%Y%m%d') AS DATE) END AS JOB_OFFR_SENT_DATE,
       CASE WHEN regexp_matches(nullif(trim(OfferExtendedDate, ' '), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN CAST(try_strptime(substring(nullif(trim(OfferExtendedDate, ' '), ''), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(nullif(trim(OfferExtendedDate, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(nullif(trim(OfferExtendedDate, ' '), ''), '%m/%d/%Y') AS DATE) WHEN regexp_matches(nullif(trim(OfferExtendedDate, ' '), ''), '^[0-9]{8}$') THEN CAST(try_strptime(nullif(trim(OfferExtendedDate, ' '), ''), '%Y%m%d') AS DATE) END AS JOB_OFFR_EXTEND_DATE,
       CASE WHEN regexp_matches(nullif(trim(OfferAcceptDate, ' '), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN CAST(try_strptime(substring(nullif(trim(OfferAcceptDate, ' '), ''), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(nullif(trim(OfferAcceptDate, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(nullif(trim(OfferAcceptDate, ' '), ''), '%m/%d/%Y') AS DATE) WHEN regexp_matches(nullif(trim(OfferAcceptDate, ' '), ''), '^[0-9]{8}$') THEN CAST(try_strptime(nullif(trim(OfferAcceptDate, ' '), ''), '%Y%m%d') AS DATE) END AS JOB_OFFR_ACCPT_DATE,
       CASE WHEN regexp_matches(nullif(trim(OfferDeclineDate, ' '), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN CAST(try_strptime(substring(nullif(trim(OfferDeclineDate, ' '), ''), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(nullif(trim(OfferDeclineDate, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(nullif(trim(OfferDeclineDate, ' '), ''), '%m/%d/%Y') AS DATE) WHEN regexp_matches(nullif(trim(OfferDeclineDate, ' '), ''), '^[0-9]{8}$') THEN CAST(try_strptime(nullif(trim(OfferDeclineDate, ' '), ''), '%Y%m%d') AS DATE) END AS JOB_OFFR_DECLN_DATE,
       CASE WHEN regexp_matches(nullif(trim(DateRescinded, ' '), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN CAST(try_strptime(substring(nullif(trim(DateRescinded, ' '), ''), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(nullif(trim(DateRescinded, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(nullif(trim(DateRescinded, ' '), ''), '%m/%d/%Y') AS DATE) WHEN regexp_matches(nullif(trim(DateRescinded, ' '), ''), '^[0-9]{8}$') THEN CAST(try_strptime(nullif(trim(DateRescinded, ' '), ''), '%Y%m%d') AS DATE) END AS JOB_OFFR_RESCIND_DATE,
       CASE WHEN regexp_matches(nullif(trim(ExpectedStartDate, ' '), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN CAST(try_strptime(substring(nullif(trim(ExpectedStartDate, ' '), ''), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(nullif(trim(ExpectedStartDate, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(nullif(trim(ExpectedStartDate, ' '), ''), '%m/%d/%Y') AS DATE) WHEN regexp_matches(nullif(trim(ExpectedStartDate, ' '), ''), '^[0-9]{8}$') THEN CAST(try_strptime(nullif(trim(ExpectedStartDate, ' '), ''), '%Y%m%d') AS DATE) END AS EXPECT_START_DATE
FROM job_app_extract WHERE SourceExtractedDate = (SELECT d FROM batch)
