-- Currency codes fitted to three characters.
SELECT SourceExtractedDate, LoadedAt, ApplicationID,
       CASE WHEN nullif(trim(SalaryCurrencyCode, ' '), '') IS NOT NULL THEN rpad(nullif(trim(SalaryCurrencyCode, ' '), ''), 3, ' ') END AS JOB_REQN_SAL_CURRN_CODE,
       CASE WHEN nullif(trim(OfferCurrency, ' '), '') IS NOT NULL THEN rpad(nullif(trim(OfferCurrency, ' '), ''), 3, ' ') END AS JOB_OFFR_SAL_CURRN_CODE
FROM job_app_extract
