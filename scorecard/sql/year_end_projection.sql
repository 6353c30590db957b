-- needs: group_panel, projection_audit, date_dimension
WITH pa AS (
    SELECT network_cd, ind_code,
           CASE rule WHEN 'C_GROWTH' THEN growth_capped WHEN 'W_GROWTH' THEN trend_capped END AS proj,
           CASE rule WHEN 'C_GROWTH' THEN growth WHEN 'W_GROWTH' THEN trend END AS proj_uncapped
    FROM projection_audit
), j AS (
    SELECT g.ach_date, g.network_cd, g.ind_code, g.den,
           CASE WHEN g.ach_date = (SELECT ach_date FROM date_dimension WHERE "offset" = 0) THEN pa.proj END AS proj,
           CASE WHEN g.ach_date = (SELECT ach_date FROM date_dimension WHERE "offset" = 0) THEN pa.proj_uncapped END AS proj_uncapped
    FROM group_panel g LEFT JOIN pa ON g.network_cd = pa.network_cd AND g.ind_code = pa.ind_code
)
SELECT ach_date, network_cd, ind_code, proj, proj_uncapped,
       CASE WHEN proj_uncapped IS NOT NULL AND den IS NOT NULL THEN den * proj_uncapped END AS num_proj,
       CASE WHEN proj_uncapped IS NOT NULL AND den IS NOT NULL THEN den END AS den_proj
FROM j
