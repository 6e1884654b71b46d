-- Folded keys reached from several raw application IDs.
SELECT upper(substring(nullif(trim(ApplicationID, ' '), ''), 1, 510)) AS KEY_FOLDED, CAST(count(DISTINCT ApplicationID) AS BIGINT) AS RAW_VARIANTS,
       CAST(max(length(ApplicationID)) AS INTEGER) AS LONGEST, CAST(count(*) AS BIGINT) AS ROW_COUNT
FROM job_app_extract WHERE upper(substring(nullif(trim(ApplicationID, ' '), ''), 1, 510)) IS NOT NULL GROUP BY 1 HAVING count(DISTINCT ApplicationID) > 1
