-- needs: quality_facts
SELECT q.ach_date, s.supplier_nm, q.ind_code, count(DISTINCT q.practice_cd) AS practices, count(*) AS rows,
       count(*) FILTER (WHERE q.num_null) AS num_null, count(*) FILTER (WHERE q.num_zero) AS num_zero,
       count(*) FILTER (WHERE q.den_null) AS den_null,
       count(*) FILTER (WHERE q.den_zero) AS den_zero
FROM quality_facts q LEFT JOIN (SELECT DISTINCT practice_cd, supplier_nm FROM system_suppliers) s
  ON q.practice_cd = s.practice_cd
WHERE q.practice_cd IS NOT NULL
GROUP BY q.ach_date, s.supplier_nm, q.ind_code
