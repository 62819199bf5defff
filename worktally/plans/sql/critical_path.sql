WITH RECURSIVE free AS (
    SELECT CLAVE, coalesce(remaining_seconds, 0) AS own FROM unclosed_issues
    WHERE CLAVE NOT IN (SELECT src FROM open_paths WHERE dst IN (SELECT src FROM open_paths WHERE src = dst))
), chains(CLAVE, steps, weight) AS (
    SELECT CLAVE, 0, own FROM free WHERE CLAVE NOT IN (SELECT src FROM open_dependencies)
    UNION ALL
    SELECT free.CLAVE, steps + 1, max(weight + own)
    FROM chains JOIN open_dependencies ON dst = chains.CLAVE JOIN free ON free.CLAVE = src
    GROUP BY free.CLAVE, steps
), heaviest AS (
    SELECT CLAVE, max(steps) AS wave, max(weight) AS weight FROM chains GROUP BY CLAVE
), critical AS (
    SELECT src AS CLAVE, first(dst ORDER BY weight DESC, dst) AS blocker
    FROM open_dependencies JOIN heaviest ON heaviest.CLAVE = dst
    GROUP BY src
)
SELECT CLAVE, wave IS NULL AS deadlocked, wave, weight / 3600 AS chain_hours,
    if(deadlocked, NULL, blocker) AS critical_blocker
FROM unclosed_issues LEFT JOIN heaviest USING (CLAVE) LEFT JOIN critical USING (CLAVE)
