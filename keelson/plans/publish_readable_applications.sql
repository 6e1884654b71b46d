SELECT
    JOB_APP_ID,
    (SELECT min(SRC_SYS_NAME) FROM src_sys WHERE SRC_SYS_ID = JOB_APP_SRC_SYS_ID) AS SRC_SYS_NAME,
    (SELECT min(SUB_SRC_SYS_NAME) FROM sub_src_sys WHERE SUB_SRC_SYS_ID = JOB_APP_SUB_SRC_SYS_ID) AS SUB_SRC_SYS_NAME,
    CAND_ID,
    JOB_REQN_ID,
    JOB_CODE,
    JOB_APP_CREATE_DATE,
    JOB_APP_UPDATE_DATE,
    JOB_OFFR_SENT_DATE,
    JOB_OFFR_EXTEND_DATE,
    JOB_OFFR_ACCPT_DATE,
    JOB_OFFR_DECLN_DATE,
    JOB_OFFR_RESCIND_DATE,
    EXPECT_START_DATE,
    MGR_EMP_ID,
    (SELECT min(DISPLAY_NAME) FROM employee_directory WHERE regexp_full_match(MGR_EMP_ID, '[0-9]+') AND EMP_ID = try_cast(MGR_EMP_ID AS HUGEINT)) AS MGR_NAME,
    REFRL_EMP_ID,
    (SELECT min(DISPLAY_NAME) FROM employee_directory WHERE regexp_full_match(REFRL_EMP_ID, '[0-9]+') AND EMP_ID = try_cast(REFRL_EMP_ID AS HUGEINT)) AS REFRL_NAME,
    (SELECT min(TYP_NAME) FROM lookup_member WHERE LOOKUP_TBL_NAME = 'JOB_OFFR_STAT_TYP' AND TYP_ID = JOB_OFFR_STAT_TYP_ID) AS JOB_OFFR_STAT_TYP_NAME,
    (SELECT min(TYP_NAME) FROM lookup_member WHERE LOOKUP_TBL_NAME = 'RELOC_POLICY_TYP' AND TYP_ID = JOB_REQN_RELOC_POLICY_TYP_ID) AS JOB_REQN_RELOC_POLICY_TYP_NAME,
    (SELECT min(TYP_NAME) FROM lookup_member WHERE LOOKUP_TBL_NAME = 'DISPOSTN_REASN_TYP' AND TYP_ID = JOB_APP_DISPOSTN_REASN_TYP_ID) AS JOB_APP_DISPOSTN_REASN_TYP_NAME,
    (SELECT min(TYP_NAME) FROM lookup_member WHERE LOOKUP_TBL_NAME = 'JOB_APP_SRC_REF_TYP' AND TYP_ID = JOB_APP_SRC_REF_TYP_ID) AS JOB_APP_SRC_REF_TYP_NAME,
    (SELECT min(TYP_NAME) FROM lookup_member WHERE LOOKUP_TBL_NAME = 'JOB_APP_SUB_SRC_REF_TYP' AND TYP_ID = JOB_APP_SUB_SRC_REF_TYP_ID) AS JOB_APP_SUB_SRC_REF_TYP_NAME,
    (SELECT min(TYP_NAME) FROM lookup_member WHERE LOOKUP_TBL_NAME = 'JOB_APP_SRC_REFRL_TYP' AND TYP_ID = JOB_APP_SRC_REFRL_TYP_ID) AS JOB_APP_SRC_REFRL_TYP_NAME,
    (SELECT min(TYP_NAME) FROM lookup_member WHERE LOOKUP_TBL_NAME = 'JOB_OFFR_DECLN_REASN_TYP' AND TYP_ID = JOB_OFFR_DECLN_REASN_TYP_ID) AS JOB_OFFR_DECLN_REASN_TYP_NAME,
    JOB_REQN_SAL_CURRN_CODE,
    JOB_OFFR_SAL_CURRN_CODE,
    EU_WRK_ELIG_FLAG,
    IMMI_REQ_FLAG,
    REACH_MGR_REVIEW_FLAG,
    REACH_MGR_SCREEN_FLAG,
    REACH_RECRUIT_SCREEN_FLAG,
    REFRL_FLAG,
    RELOC_REQ_FLAG,
    JOB_OFFR_STOCK_OPTN_CNT,
    JOB_OFFR_BASE_AMT_LOCAL,
    JOB_OFFR_BONUS_AMT_LOCAL,
    JOB_OFFR_SIGN_BONUS_AMT_LOCAL,
    ALW_1_AMT_LOCAL,
    ALW_2_AMT_LOCAL,
    ALW_3_AMT_LOCAL
FROM job_app
