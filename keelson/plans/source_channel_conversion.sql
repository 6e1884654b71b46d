-- Applications, offers and acceptances per source and referral type.
SELECT s.SOURCE_TYPE, r.REFERRAL_TYPE, CAST(count(*) AS BIGINT) AS APPLICATIONS,
       CAST(count(a.JOB_OFFR_SENT_DATE) AS BIGINT) AS OFFERS, CAST(count(a.JOB_OFFR_ACCPT_DATE) AS BIGINT) AS ACCEPTED,
       CASE WHEN count(a.JOB_OFFR_SENT_DATE) > 0 THEN count(a.JOB_OFFR_ACCPT_DATE) / count(a.JOB_OFFR_SENT_DATE) END AS ACCEPT_RATE
FROM job_app a
LEFT JOIN (SELECT TYP_ID, min(TYP_NAME) AS SOURCE_TYPE FROM lookup_member WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) = 'JOB_APP_SRC_REF_TYP' GROUP BY 1) s ON s.TYP_ID = a.JOB_APP_SRC_REF_TYP_ID
LEFT JOIN (SELECT TYP_ID, min(TYP_NAME) AS REFERRAL_TYPE FROM lookup_member WHERE upper(rtrim(LOOKUP_TBL_NAME, ' ')) = 'JOB_APP_SRC_REFRL_TYP' GROUP BY 1) r ON r.TYP_ID = a.JOB_APP_SRC_REFRL_TYP_ID
GROUP BY 1, 2
