-- needs: unit_facts, build_organisation
SELECT u.ach_date, o.network_cd, u.ind_code, count(DISTINCT u.practice_cd) AS practices,
       count(DISTINCT CASE WHEN NOT u.submit_status THEN u.practice_cd END) AS missing
FROM unit_facts u JOIN build_organisation o ON u.practice_cd = o.practice_cd
GROUP BY u.ach_date, o.network_cd, u.ind_code
