-- needs: ingest_submissions
WITH lk AS (
    SELECT DISTINCT src_code, measure AS field_name, measure_type
    FROM measure_dictionary WHERE measure_type IN ('NUM', 'DEN', 'PCA')
), r AS (
    SELECT s.ach_date, s.org_code,
           CASE WHEN s.src_code = 'QX091' AND s.ach_date <= 20230331 THEN 'QX104'
                WHEN s.src_code = 'QX092' AND s.ach_date <= 20230331 THEN 'QX105'
                ELSE s.src_code END AS src_code,
           lk.measure_type, s.value
    FROM ingest_submissions s JOIN lk ON s.src_code = lk.src_code AND s.field_name = lk.field_name
    WHERE (s.last_submission IS NOT DISTINCT FROM 'Y' OR coalesce(s.submit_user_id = 'svc-central-loader', false))
      AND s.field_name <> 'Number of a by a clinician within booking days who in - category A category B.'
)
SELECT ach_date, org_code, src_code,
       sum(CASE WHEN measure_type = 'NUM' THEN value END) AS num,
       sum(CASE WHEN measure_type = 'DEN' THEN value END) AS den,
       sum(CASE WHEN measure_type = 'PCA' THEN value END) AS pca
FROM r WHERE src_code IN ('QX101', 'QX102', 'QX103', 'QX104', 'QX105')
GROUP BY ach_date, org_code, src_code
