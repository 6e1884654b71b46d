-- Per extract date: rows, distinct keys, NULL keys, repeats and load span.
WITH d AS (SELECT ApplicationID, CandidateID, ReqID, JobProfileID, CreatedDateTime, ModifiedDateTime, OfferSentDate, OfferExtendedDate, OfferAcceptDate, OfferDeclineDate, DateRescinded, ExpectedStartDate, ReportsToManager, ReferredBy, RARSTATUS, RelocationPolicy, DispositionReason, SourceReferenceType, SourceReferringValue, SrcAvenueType, OfferDeclineReason, SalaryCurrencyCode, OfferCurrency, EUWorkEligibility, ImmigrationRequired, ReachedHiringManagerReviewFlag, ReachedHiringManagerScreenFlag, ReachedRecruiterScreenFlag, SrcAvenueValue, RelocationRequired, OfferOptions, OfferBase, OfferBonus, OfferSigningBonus, AllowanceAmount1, AllowanceAmount2, AllowanceAmount3, SourceExtractedDate, LoadedAt, count(*) AS m FROM job_app_extract GROUP BY ALL)
SELECT SourceExtractedDate,
       CAST(sum(m) AS BIGINT) AS ROW_COUNT,
       CAST(count(DISTINCT upper(substring(nullif(trim(ApplicationID, ' '), ''), 1, 510))) AS BIGINT) AS KEY_COUNT,
       CAST(sum(CASE WHEN upper(substring(nullif(trim(ApplicationID, ' '), ''), 1, 510)) IS NULL THEN m ELSE 0 END) AS BIGINT) AS NULL_KEY_ROWS,
       CAST(sum(m) - count(*) AS BIGINT) AS REPEAT_ROWS,
       min(LoadedAt) AS FIRST_LOADED, max(LoadedAt) AS LAST_LOADED
FROM d GROUP BY SourceExtractedDate
