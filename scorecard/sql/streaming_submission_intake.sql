-- needs: ingest_submissions
SELECT * FROM ingest_submissions
