-- Control summary per target and source.
SELECT TARGET_TBL_NAME, SRC_TBL_NAME, CAST(count(*) AS BIGINT) AS LOADED_DATES, max(SRC_FILE_DATE) AS LAST_FILE_DATE,
       CAST(count(*) FILTER (WHERE coalesce(REPROCESS_FLAG, 0) = 1) AS BIGINT) AS FLAGGED_DATES,
       CAST(sum(SRC_TBL_REC_CNT) AS BIGINT) AS ROWS_PROCESSED, max(TARGET_TBL_LOAD_DATETM) AS LAST_TARGET_LOAD
FROM etl_control GROUP BY 1, 2
