WITH tasks AS (
    SELECT * FROM portfolio_issues WHERE TIPO = 'Tarea general' AND CENTRO IS NOT NULL AND FASE IS NOT NULL
), sums AS (
    SELECT SOLUCION, CENTRO, 'HBS_RESTANTES' AS measure, FASE, sum(remaining_seconds) // 3600 AS amount
    FROM tasks GROUP BY ALL
    UNION ALL
    SELECT SOLUCION, CENTRO, 'DIAS', FASE, sum(DIAS) FROM tasks GROUP BY ALL
)
SELECT SOLUCION, CENTRO, measure, coalesce(COLUMNS(* EXCLUDE (SOLUCION, CENTRO, measure)), 0)::BIGINT
FROM (PIVOT sums ON FASE IN ('APS', 'RP', 'PRE', 'IMP', 'ARR', 'CON', 'EXT', 'PN3') USING sum(amount))
