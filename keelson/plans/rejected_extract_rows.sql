-- Rows of the next pending batch the load sets aside.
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
), d AS (
  SELECT ApplicationID, CandidateID, ReqID, JobProfileID, CreatedDateTime, ModifiedDateTime, OfferSentDate, OfferExtendedDate, OfferAcceptDate, OfferDeclineDate, DateRescinded, ExpectedStartDate, ReportsToManager, ReferredBy, RARSTATUS, RelocationPolicy, DispositionReason, SourceReferenceType, SourceReferringValue, SrcAvenueType, OfferDeclineReason, SalaryCurrencyCode, OfferCurrency, EUWorkEligibility, ImmigrationRequired, ReachedHiringManagerReviewFlag, ReachedHiringManagerScreenFlag, ReachedRecruiterScreenFlag, SrcAvenueValue, RelocationRequired, OfferOptions, OfferBase, OfferBonus, OfferSigningBonus, AllowanceAmount1, AllowanceAmount2, AllowanceAmount3, SourceExtractedDate, LoadedAt, count(*) AS m, upper(substring(nullif(trim(ApplicationID, ' '), ''), 1, 510)) AS k FROM job_app_extract
  WHERE SourceExtractedDate = (SELECT d FROM batch) GROUP BY ALL
), lt AS (SELECT k, max(LoadedAt) AS latest FROM d GROUP BY k)
SELECT ApplicationID, LoadedAt, reason AS REJECT_REASON, CAST(CASE WHEN reason = 'repeat' THEN m - 1 ELSE m END AS BIGINT) AS ROW_COUNT
FROM (
  SELECT d.*, CASE WHEN d.k IS NULL THEN 'null key' WHEN d.LoadedAt < lt.latest THEN 'superseded'
                   WHEN d.m > 1 THEN 'repeat' END AS reason
  FROM d LEFT JOIN lt ON lt.k IS NOT DISTINCT FROM d.k
) WHERE reason IS NOT NULL
