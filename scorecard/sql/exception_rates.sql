-- needs: parse_national_counts
SELECT ind_code, ach_date,
       CAST(num AS DOUBLE) / nullif(CAST(den AS DOUBLE), 0) AS ach,
       CAST(num AS DOUBLE) / nullif(CAST(den AS DOUBLE) + CAST(pca AS DOUBLE), 0) AS ach_prepca,
       CAST(pca AS DOUBLE) / nullif(CAST(den AS DOUBLE) + CAST(pca AS DOUBLE), 0) AS p_pca
FROM parse_national_counts
