-- needs: ingest_submissions
SELECT s.src_code, s.field_name, count(*) AS rows
FROM ingest_submissions s
WHERE NOT EXISTS (SELECT 1 FROM measure_dictionary d WHERE d.src_code = s.src_code AND d.measure = s.field_name)
GROUP BY s.src_code, s.field_name
