SELECT feed_id, time_text,
       CASE WHEN regexp_full_match(time_text,
                ' *\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d) *')
            THEN TRY_CAST(trim(time_text) AS TIMESTAMPTZ) END AS time
FROM metric_feed
