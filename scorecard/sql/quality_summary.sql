-- needs: quality_facts
SELECT ach_date, network_cd, ind_code, count(*) AS rows,
       count(*) FILTER (WHERE num_null) AS num_null, count(*) FILTER (WHERE num_zero) AS num_zero,
       count(*) FILTER (WHERE den_null) AS den_null, count(*) FILTER (WHERE den_zero) AS den_zero
FROM quality_facts GROUP BY ach_date, network_cd, ind_code
