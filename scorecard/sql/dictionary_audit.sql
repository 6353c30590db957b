SELECT ind_code, src_code, measure, measure_type FROM measure_dictionary
WHERE coalesce(fix, measure_type) = 'UKN'
