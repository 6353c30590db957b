-- needs: payouts, organisation_dimension
WITH m AS (SELECT DISTINCT network_cd, region_cd FROM organisation_dimension)
SELECT p.ach_date, m.region_cd, p.ind_code, count(DISTINCT p.network_cd) AS networks,
       sum(p.payout) AS payout, sum(p.payout_proj) AS payout_proj, sum(p.budget) AS budget
FROM payouts p LEFT JOIN m ON p.network_cd = m.network_cd
GROUP BY p.ach_date, m.region_cd, p.ind_code
