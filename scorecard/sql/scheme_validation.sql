SELECT ind_code, problem FROM (
    SELECT ind_code,
           CASE WHEN direction IS DISTINCT FROM 'UP' THEN 'direction'
                WHEN lower IS NULL OR upper IS NULL OR lower >= upper THEN 'thresholds'
                WHEN points IS NULL OR point_value IS NULL OR points < 0 OR point_value < 0 THEN 'points'
           END AS problem
    FROM scheme_rules
) WHERE problem IS NOT NULL
