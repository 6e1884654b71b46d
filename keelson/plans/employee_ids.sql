-- Employee IDs from person fields.
SELECT SourceExtractedDate, LoadedAt, ApplicationID,
       CASE WHEN regexp_matches(nullif(trim(ReportsToManager, ' '), ''), '\(([0-9]+)\)$') THEN regexp_extract(nullif(trim(ReportsToManager, ' '), ''), '\(([0-9]+)\)$', 1) WHEN regexp_matches(nullif(trim(ReportsToManager, ' '), ''), '^[0-9]+$') THEN nullif(trim(ReportsToManager, ' '), '') END AS MGR_EMP_ID,
       CASE WHEN regexp_matches(nullif(trim(ReferredBy, ' '), ''), '\(([0-9]+)\)$') THEN regexp_extract(nullif(trim(ReferredBy, ' '), ''), '\(([0-9]+)\)$', 1) WHEN regexp_matches(nullif(trim(ReferredBy, ' '), ''), '^[0-9]+$') THEN nullif(trim(ReferredBy, ' '), '') END AS REFRL_EMP_ID
FROM job_app_extract
