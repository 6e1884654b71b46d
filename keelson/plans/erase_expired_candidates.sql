WITH active AS (
    SELECT upper(rtrim(substr(trim(CandidateID, ' '), 1, 510), ' ')) AS cand, SourceExtractedDate AS day FROM job_app_extract
    UNION ALL
    SELECT upper(rtrim(CAND_ID, ' ')), JOB_APP_UPDATE_DATE FROM job_app
), expired AS (
    SELECT cand FROM active WHERE cand <> '' GROUP BY cand HAVING max(day) < DATE '2024-01-01'
)
SELECT j.* FROM job_app j WHERE NOT EXISTS (SELECT 1 FROM expired e WHERE e.cand = upper(rtrim(j.CAND_ID, ' ')))
