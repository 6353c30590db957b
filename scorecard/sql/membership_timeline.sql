WITH m AS (
    SELECT DISTINCT practice_cd, network_cd, try_strptime(CAST(start_rel AS VARCHAR), '%Y%m%d')::DATE AS a,
           CASE WHEN end_rel IS NULL THEN DATE '9999-12-31' ELSE try_strptime(CAST(end_rel AS VARCHAR), '%Y%m%d')::DATE END AS b
    FROM memberships
), days AS (
    SELECT * FROM m WHERE a IS NOT NULL AND b >= a
), edges AS (  -- +1 when a membership starts, -1 on the day after its end
    SELECT practice_cd, network_cd, a AS d, 1 AS n FROM days
    UNION ALL SELECT practice_cd, network_cd, b + 1, -1 FROM days
    UNION ALL SELECT practice_cd, '*', a, 1 FROM days
    UNION ALL SELECT practice_cd, '*', b + 1, -1 FROM days
), open AS (
    SELECT practice_cd, network_cd, d, sum(sum(n)) OVER (PARTITION BY practice_cd, network_cd ORDER BY d) AS now
    FROM edges GROUP BY practice_cd, network_cd, d
), turns AS (
    SELECT * FROM (SELECT *, lag(now) OVER (PARTITION BY practice_cd, network_cd ORDER BY d) AS before FROM open)
    WHERE (now > 0) <> coalesce(before > 0, false)
), spans AS (
    SELECT practice_cd, network_cd, now > 0 AS inside, d AS first,
           lead(d) OVER (PARTITION BY practice_cd, network_cd ORDER BY d) - 1 AS last FROM turns
), kept AS (
    SELECT practice_cd, 'member' AS kind, network_cd, first, CASE WHEN last < DATE '9999-12-31' THEN last END AS last
    FROM spans WHERE inside AND network_cd <> '*'
    UNION ALL
    SELECT practice_cd, 'gap', NULL, first, last FROM spans WHERE NOT inside AND network_cd = '*' AND first <= DATE '9999-12-31'
)
SELECT practice_cd, kind, network_cd, CAST(strftime(first, '%Y%m%d') AS INTEGER) AS first_day,
       CAST(strftime(last, '%Y%m%d') AS INTEGER) AS last_day, last - first + 1 AS days
FROM kept
