-- Offer amounts of the next pending batch as four-place decimals.
WITH pend_stats AS (
  SELECT SourceExtractedDate AS d, count(*) AS n, max(LoadedAt) AS m FROM job_app_extract GROUP BY 1
), pend_ctl AS (
  SELECT SRC_FILE_DATE AS d, bool_or(coalesce(REPROCESS_FLAG, 0) = 1) AS flag,
         min(SRC_TBL_LOAD_DATETM) AS rec, bool_or(SRC_TBL_LOAD_DATETM IS NULL) AS recnull
  FROM etl_control
  WHERE upper(rtrim(TARGET_TBL_NAME, ' ')) = 'JOB_APP' AND upper(rtrim(SRC_TBL_NAME, ' ')) = 'WDJOBAPPLICATIONEXTRACT'
  GROUP BY 1
), batch AS (
  SELECT min(s.d) AS d FROM pend_stats s LEFT JOIN pend_ctl c ON c.d = s.d
  WHERE c.d IS NULL OR c.flag OR c.recnull OR s.m > c.rec
)
SELECT SourceExtractedDate, LoadedAt, ApplicationID,
       CASE WHEN regexp_matches(nullif(trim(OfferBase, ' '), ''), '^[+-]?[0-9]{1,15}(\.[0-9]+)?$') THEN TRY_CAST(nullif(trim(OfferBase, ' '), '') AS DECIMAL(19,4)) END AS JOB_OFFR_BASE_AMT_LOCAL,
       CASE WHEN regexp_matches(nullif(trim(OfferBonus, ' '), ''), '^[+-]?[0-9]{1,15}(\.[0-9]+)?$') THEN TRY_CAST(nullif(trim(OfferBonus, ' '), '') AS DECIMAL(19,4)) END AS JOB_OFFR_BONUS_AMT_LOCAL,
       CASE WHEN regexp_matches(nullif(trim(OfferSigningBonus, ' '), ''), '^[+-]?[0-9]{1,15}(\.[0-9]+)?$') THEN TRY_CAST(nullif(trim(OfferSigningBonus, ' '), '') AS DECIMAL(19,4)) END AS JOB_OFFR_SIGN_BONUS_AMT_LOCAL
FROM job_app_extract WHERE SourceExtractedDate = (SELECT d FROM batch)
