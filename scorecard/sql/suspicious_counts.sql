-- needs: clean_measures
WITH usual AS (
    SELECT org_code, src_code, median(den) AS usual_den, count(den) AS known
    FROM clean_measures WHERE org_code IS NOT NULL GROUP BY org_code, src_code
), found AS (
    SELECT c.ach_date, c.org_code, c.src_code, c.num, c.den, u.usual_den,
           CASE WHEN c.num > c.den THEN 'num above den'
                WHEN u.known >= 4 AND (c.den > 3 * u.usual_den OR 3 * c.den < u.usual_den) THEN 'den jump' END AS problem
    FROM clean_measures c JOIN usual u ON c.org_code = u.org_code AND c.src_code = u.src_code
)
SELECT * FROM found WHERE problem IS NOT NULL
