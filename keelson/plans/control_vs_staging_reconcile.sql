-- Recorded rows per JOB_APP date against the rows staging holds.
SELECT c.SRC_FILE_DATE,
       CAST(c.SRC_TBL_REC_CNT AS BIGINT) AS RECORDED,
       CAST((SELECT count(*) FROM job_app_extract x WHERE x.SourceExtractedDate = c.SRC_FILE_DATE) AS BIGINT) AS STAGED,
       CAST((SELECT count(*) FROM job_app_extract x WHERE x.SourceExtractedDate = c.SRC_FILE_DATE
             AND x.LoadedAt > c.SRC_TBL_LOAD_DATETM) AS BIGINT) AS STAGED_AFTER_LOAD,
       CAST(c.SRC_TBL_REC_CNT - (SELECT count(*) FROM job_app_extract x WHERE x.SourceExtractedDate = c.SRC_FILE_DATE) AS BIGINT) AS DIFF
FROM etl_control c WHERE c.TARGET_TBL_NAME = 'JOB_APP'
