-- Candidates with several applications.
SELECT upper(rtrim(CAND_ID, ' ')) AS CAND_KEY, CAST(count(*) AS BIGINT) AS APPLICATIONS,
       CAST(count(DISTINCT JOB_REQN_ID) AS BIGINT) AS REQUISITIONS, bool_or(JOB_OFFR_ACCPT_DATE IS NOT NULL) AS ANY_ACCEPTED
FROM job_app WHERE CAND_ID IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
