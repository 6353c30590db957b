-- needs: build_list
WITH l AS (
    SELECT network_cd, CAST(sum(list_size) AS BIGINT) AS network_list FROM build_list GROUP BY network_cd
)
SELECT network_cd, network_list, (SELECT avg(network_list) FROM l) AS mean_list FROM l
