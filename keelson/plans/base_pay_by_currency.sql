-- Offered base pay per offer currency.
SELECT JOB_OFFR_SAL_CURRN_CODE, CAST(count(*) AS BIGINT) AS OFFERS,
       CAST(sum(JOB_OFFR_BASE_AMT_LOCAL) AS DECIMAL(38,4)) AS TOTAL,
       min(JOB_OFFR_BASE_AMT_LOCAL) AS MIN_AMT, max(JOB_OFFR_BASE_AMT_LOCAL) AS MAX_AMT,
       CAST(avg(JOB_OFFR_BASE_AMT_LOCAL) AS DOUBLE) AS AVG_AMT
FROM job_app WHERE JOB_OFFR_BASE_AMT_LOCAL IS NOT NULL GROUP BY 1
