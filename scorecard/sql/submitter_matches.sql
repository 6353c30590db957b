-- needs: unmapped_submitters, build_organisation, ingest_submissions, clean_measures
WITH u AS (SELECT org_code, cells FROM unmapped_submitters WHERE no_network),
p AS (SELECT DISTINCT practice_cd, practice_nm FROM build_organisation WHERE practice_cd IS NOT NULL),
by_code AS (
    SELECT DISTINCT u.org_code, p.practice_cd, 'code' AS basis, 1.0 AS similarity
    FROM u JOIN p ON lower(trim(u.org_code)) = lower(trim(p.practice_cd))
), sent AS (
    SELECT DISTINCT org_code AS code, lower(trim(regexp_replace(practice_nm, '\s+', ' ', 'g'))) AS nm
    FROM ingest_submissions WHERE org_code IN (SELECT org_code FROM u) AND org_code NOT IN (SELECT org_code FROM by_code)
), named AS (
    SELECT DISTINCT practice_cd AS code, lower(trim(regexp_replace(practice_nm, '\s+', ' ', 'g'))) AS nm FROM p
), cut AS (
    SELECT nm, list_distinct([nm[i:i + 2] FOR i IN range(1, length(nm) - 1)]) AS parts
    FROM (SELECT nm FROM sent UNION SELECT nm FROM named) WHERE nm IS NOT NULL
), pairs AS (
    SELECT s.code AS org_code, n.code AS practice_cd,
           max(coalesce(len(list_intersect(a.parts, b.parts)) / nullif(len(list_distinct(a.parts || b.parts)), 0), 0)) AS similarity
    FROM sent s JOIN cut a ON s.nm = a.nm CROSS JOIN named n JOIN cut b ON n.nm = b.nm GROUP BY s.code, n.code
), by_name AS (
    SELECT org_code, practice_cd, 'name' AS basis, similarity FROM pairs
    WHERE similarity >= 0.7 QUALIFY similarity = max(similarity) OVER (PARTITION BY org_code)
), found AS (SELECT * FROM by_code UNION ALL SELECT * FROM by_name),
c AS (SELECT org_code AS practice_cd, count(*) AS n FROM clean_measures GROUP BY org_code)
SELECT u.org_code, f.practice_cd, coalesce(f.basis, 'none') AS basis, f.similarity, u.cells,
       CASE WHEN f.practice_cd IS NOT NULL THEN coalesce(c.n, 0) END AS practice_cells
FROM u LEFT JOIN found f ON u.org_code = f.org_code LEFT JOIN c ON f.practice_cd = c.practice_cd
