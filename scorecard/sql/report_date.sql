-- needs: ingest_submissions
SELECT CAST(max(ach_date) AS INTEGER) AS report_date FROM ingest_submissions
