SELECT *, CASE WHEN regexp_full_match(
                   snapshot_text, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})? *')
               THEN TRY_CAST(trim(snapshot_text) || 'Z' AS TIMESTAMPTZ) END AS snapshot_ts
FROM staged_levels
