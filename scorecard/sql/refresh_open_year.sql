-- needs: ingest_submissions
SELECT * FROM ingest_submissions WHERE ach_date <= 20230331
UNION ALL
SELECT * FROM ingest_submissions WHERE ach_date > 20230331 AND last_submission = 'Y'
