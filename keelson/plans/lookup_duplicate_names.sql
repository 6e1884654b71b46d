-- Members of one lookup sharing a folded name.
SELECT LOOKUP_TBL_NAME, upper(rtrim(TYP_NAME, ' ')) AS NAME_KEY, CAST(count(*) AS BIGINT) AS MEMBERS,
       min(TYP_ID) AS MIN_ID, max(TYP_ID) AS MAX_ID
FROM lookup_member GROUP BY 1, 2 HAVING count(*) > 1
