-- Open applications idle for more than 90 days before 2025-01-01.
SELECT a.JOB_APP_ID, a.JOB_APP_SRC_SYS_ID, a.JOB_APP_SUB_SRC_SYS_ID, a.JOB_REQN_ID, a.JOB_APP_UPDATE_DATE,
       CAST(DATE '2025-01-01' - a.JOB_APP_UPDATE_DATE AS INTEGER) AS DAYS_IDLE
FROM job_app a
WHERE a.JOB_APP_UPDATE_DATE IS NOT NULL AND DATE '2025-01-01' - a.JOB_APP_UPDATE_DATE > 90
  AND a.JOB_OFFR_STAT_TYP_ID IN (SELECT TYP_ID FROM lookup_member
      WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) = 'JOB_OFFR_STAT_TYP' AND upper(rtrim(TYP_NAME, ' ')) IN ('OPEN', 'OFFER EXTENDED'))
