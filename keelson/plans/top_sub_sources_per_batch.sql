-- Ten most frequent sub-source names per extract date.
WITH c AS (
  SELECT SourceExtractedDate, upper(rtrim(nullif(trim(SourceReferringValue, ' '), ''), ' ')) AS NAME_KEY, count(*) AS n
  FROM job_app_extract WHERE nullif(trim(SourceReferringValue, ' '), '') IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY SourceExtractedDate ORDER BY n DESC, NAME_KEY) AS rk FROM c
)
SELECT SourceExtractedDate, CAST(rk AS INTEGER) AS RANK, NAME_KEY, CAST(n AS BIGINT) AS ROW_COUNT FROM r WHERE rk <= 10
