-- Cleaned text IDs cut to their stored lengths, one row per extract row.
SELECT SourceExtractedDate, LoadedAt, ApplicationID,
       substring(nullif(trim(ApplicationID, ' '), ''), 1, 510) AS JOB_APP_ID,
       substring(nullif(trim(CandidateID, ' '), ''), 1, 510) AS CAND_ID,
       substring(nullif(trim(ReqID, ' '), ''), 1, 100) AS JOB_REQN_ID,
       substring(nullif(trim(JobProfileID, ' '), ''), 1, 50) AS JOB_CODE
FROM job_app_extract
