-- Allowance amounts read as money; anything unreadable is NULL.
SELECT SourceExtractedDate, LoadedAt, ApplicationID,
       CAST(CASE WHEN abs((CASE WHEN regexp_matches(replace(regexp_replace(nullif(trim(AllowanceAmount1, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(nullif(trim(AllowanceAmount1, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', '') AS DECIMAL(38,4)) END)) <= 922337203685477.5807 THEN (CASE WHEN regexp_matches(replace(regexp_replace(nullif(trim(AllowanceAmount1, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(nullif(trim(AllowanceAmount1, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', '') AS DECIMAL(38,4)) END) END AS DECIMAL(19,4)) AS ALW_1_AMT_LOCAL,
       CAST(CASE WHEN abs((CASE WHEN regexp_matches(replace(regexp_replace(nullif(trim(AllowanceAmount2, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(nullif(trim(AllowanceAmount2, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', '') AS DECIMAL(38,4)) END)) <= 922337203685477.5807 THEN (CASE WHEN regexp_matches(replace(regexp_replace(nullif(trim(AllowanceAmount2, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(nullif(trim(AllowanceAmount2, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', '') AS DECIMAL(38,4)) END) END AS DECIMAL(19,4)) AS ALW_2_AMT_LOCAL,
       CAST(CASE WHEN abs((CASE WHEN regexp_matches(replace(regexp_replace(nullif(trim(AllowanceAmount3, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(nullif(trim(AllowanceAmount3, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', '') AS DECIMAL(38,4)) END)) <= 922337203685477.5807 THEN (CASE WHEN regexp_matches(replace(regexp_replace(nullif(trim(AllowanceAmount3, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(nullif(trim(AllowanceAmount3, ' '), ''), '^(-?)[$€£¥]', '\1'), ',', '') AS DECIMAL(38,4)) END) END AS DECIMAL(19,4)) AS ALW_3_AMT_LOCAL
FROM job_app_extract
