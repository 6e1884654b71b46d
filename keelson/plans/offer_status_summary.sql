-- Applications and total base pay per offer status.
SELECT a.JOB_OFFR_STAT_TYP_ID, n.OFFER_STATUS, CAST(count(*) AS BIGINT) AS APPLICATIONS,
       CAST(sum(a.JOB_OFFR_BASE_AMT_LOCAL) AS DECIMAL(38,4)) AS BASE_PAY_TOTAL
FROM job_app a LEFT JOIN (SELECT TYP_ID, min(TYP_NAME) AS OFFER_STATUS FROM lookup_member WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) = 'JOB_OFFR_STAT_TYP' GROUP BY 1) n ON n.TYP_ID = a.JOB_OFFR_STAT_TYP_ID
GROUP BY 1, 2
