SELECT practice_cd, count(*) AS size_rows, CAST(sum(patients) AS BIGINT) AS total_patients
FROM list_sizes GROUP BY practice_cd HAVING count(*) > 1
