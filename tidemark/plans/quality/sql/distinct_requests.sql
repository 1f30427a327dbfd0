-- Each request once, and whether it failed.
SELECT DISTINCT * EXCLUDE (body), coalesce(status >= 400, true) AS failed FROM payloads
