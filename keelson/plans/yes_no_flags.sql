-- Yes/no flags as 1, 0 or NULL.
SELECT SourceExtractedDate, LoadedAt, ApplicationID,
       CAST(CASE WHEN upper(nullif(trim(EUWorkEligibility, ' '), '')) IN ('YES','TRUE') THEN 1 WHEN upper(nullif(trim(EUWorkEligibility, ' '), '')) IN ('NO','FALSE') THEN 0 END AS SMALLINT) AS EU_WRK_ELIG_FLAG,
       CAST(CASE WHEN upper(nullif(trim(ImmigrationRequired, ' '), '')) IN ('YES','TRUE') THEN 1 WHEN upper(nullif(trim(ImmigrationRequired, ' '), '')) IN ('NO','FALSE') THEN 0 END AS SMALLINT) AS IMMI_REQ_FLAG,
       CAST(CASE WHEN upper(nullif(trim(ReachedHiringManagerReviewFlag, ' '), '')) IN ('YES','TRUE') THEN 1 WHEN upper(nullif(trim(ReachedHiringManagerReviewFlag, ' '), '')) IN ('NO','FALSE') THEN 0 END AS SMALLINT) AS REACH_MGR_REVIEW_FLAG,
       CAST(CASE WHEN upper(nullif(trim(ReachedHiringManagerScreenFlag, ' '), '')) IN ('YES','TRUE') THEN 1 WHEN upper(nullif(trim(ReachedHiringManagerScreenFlag, ' '), '')) IN ('NO','FALSE') THEN 0 END AS SMALLINT) AS REACH_MGR_SCREEN_FLAG,
       CAST(CASE WHEN upper(nullif(trim(ReachedRecruiterScreenFlag, ' '), '')) IN ('YES','TRUE') THEN 1 WHEN upper(nullif(trim(ReachedRecruiterScreenFlag, ' '), '')) IN ('NO','FALSE') THEN 0 END AS SMALLINT) AS REACH_RECRUIT_SCREEN_FLAG,
       CAST(CASE WHEN upper(nullif(trim(RelocationRequired, ' '), '')) IN ('YES','TRUE') THEN 1 WHEN upper(nullif(trim(RelocationRequired, ' '), '')) IN ('NO','FALSE') THEN 0 END AS SMALLINT) AS RELOC_REQ_FLAG
FROM job_app_extract
