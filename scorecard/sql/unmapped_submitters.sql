-- needs: clean_measures, build_organisation
WITH c AS (SELECT org_code, count(*) AS cells FROM clean_measures WHERE org_code IS NOT NULL GROUP BY org_code),
f AS (
    SELECT org_code,
           org_code NOT IN (SELECT practice_cd FROM build_organisation WHERE practice_cd IS NOT NULL) AS no_network,
           org_code NOT IN (SELECT practice_cd FROM list_sizes WHERE practice_cd IS NOT NULL) AS no_size,
           cells
    FROM c
)
SELECT * FROM f WHERE no_network OR no_size
