WITH RECURSIVE planned AS (
    SELECT CLAVE, greatest(INICIO::DATE, DATE '2024-02-10') AS earliest, FIN::DATE AS planned_end,
        greatest(planned_end - earliest, 0)::INTEGER AS days_left
    FROM unclosed_issues
    WHERE FIN::DATE >= INICIO::DATE
), links AS (
    SELECT * FROM dependencies WHERE src IN (SELECT CLAVE FROM planned) AND dst IN (SELECT CLAVE FROM planned)
), reached(src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT reached.src, links.dst FROM reached JOIN links ON links.src = reached.dst
), free AS (
    SELECT * FROM planned
    WHERE CLAVE NOT IN (SELECT src FROM reached WHERE dst IN (SELECT src FROM reached WHERE src = dst))
), pushed(CLAVE, end_day) AS (
    SELECT CLAVE, earliest + days_left FROM free
    UNION
    SELECT free.CLAVE, end_day + 1 + days_left
    FROM pushed JOIN links ON dst = pushed.CLAVE JOIN free ON free.CLAVE = src
)
SELECT CLAVE, max(end_day) IS NULL AS deadlocked, max(end_day) - days_left AS forecast_start,
    max(end_day) AS forecast_end, max(end_day) - planned_end AS slip_days
FROM planned LEFT JOIN pushed USING (CLAVE)
GROUP BY CLAVE, days_left, planned_end
