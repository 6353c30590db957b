-- needs: ingest_submissions
WITH lk AS (
    SELECT DISTINCT src_code, measure AS field_name FROM measure_dictionary WHERE measure_type IN ('NUM', 'DEN', 'PCA')
), r AS (
    SELECT s.*, (s.last_submission IS NOT DISTINCT FROM 'Y' OR coalesce(s.submit_user_id = 'svc-central-loader', false)) AS ok
    FROM ingest_submissions s JOIN lk ON s.src_code = lk.src_code AND s.field_name = lk.field_name
    WHERE s.field_name <> 'Number of a by a clinician within booking days who in - category A category B.'
)
SELECT ach_date, org_code, src_code, field_name,
       count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE NOT ok) AS superseded
FROM r GROUP BY ach_date, org_code, src_code, field_name
HAVING count(*) FILTER (WHERE ok) > 1 OR count(*) FILTER (WHERE NOT ok) > 0
