-- ERROR events and whether a later successful END of the task and date exists.
SELECT e.TASK_NAME, e.SRC_FILE_DATE, e.EVENT_TIME AS ERROR_TIME, e.Message AS ERROR_TEXT,
       EXISTS (SELECT 1 FROM etl_execution_log x WHERE x.TASK_NAME = e.TASK_NAME AND x.SRC_FILE_DATE = e.SRC_FILE_DATE
               AND upper(x.EventName) = 'END' AND x.EVENT_TIME > e.EVENT_TIME
               AND (coalesce(x.RecordsInserted, 0) + coalesce(x.RecordsUpdated, 0) > 0 OR x.Message = '')) AS RECOVERED
FROM etl_execution_log e WHERE upper(e.EventName) = 'ERROR'
