-- Registry IDs of the extract's source system.
WITH cand AS (
  SELECT DISTINCT b.SRC_SYS_ID, b.SUB_SRC_SYS_ID
  FROM src_sys_sub_src_sys b
  JOIN src_sys s ON s.SRC_SYS_ID = b.SRC_SYS_ID AND upper(rtrim(s.SRC_SYS_NAME, ' ')) = 'WORKDAY'
  JOIN sub_src_sys u ON u.SUB_SRC_SYS_ID = b.SUB_SRC_SYS_ID AND upper(rtrim(u.SUB_SRC_SYS_NAME, ' ')) = 'NOT APPLICABLE'
)
SELECT CAST(min(SRC_SYS_ID) AS SMALLINT) AS JOB_APP_SRC_SYS_ID, CAST(min(SUB_SRC_SYS_ID) AS SMALLINT) AS JOB_APP_SUB_SRC_SYS_ID
FROM cand
