SELECT ind_code, src_code, ind_area, ind_desc, ind_type, CAST(lower AS DOUBLE) AS lt, CAST(upper AS DOUBLE) AS ut,
       CAST(points AS INTEGER) AS points, CAST(point_value AS INTEGER) AS point_value, budget
FROM scheme_rules
