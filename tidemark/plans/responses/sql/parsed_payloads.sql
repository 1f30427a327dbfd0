-- Each payload once, with its body as JSON if the request succeeded and the body is valid.
SELECT *, CASE WHEN status < 400 AND json_valid(body) THEN body::JSON END AS doc
FROM (SELECT DISTINCT * FROM payloads)
