WITH counted AS (
    SELECT i.CLAVE, i.SOLUCION, i.ESTADO_AGRUPADO, i.HBS_RESTANTES,
        count(*) FILTER (b.ESTADO_AGRUPADO <> 'CERRADA') AS open_blockers,
        count(*) FILTER (b.ESTADO_AGRUPADO = 'CERRADA') AS closed_blockers,
        count(dst) - count(b.CLAVE) AS missing_blockers
    FROM portfolio_issues i
    LEFT JOIN dependencies ON src = i.CLAVE AND dst <> src
    LEFT JOIN exported_issues b ON b.CLAVE = dst
    WHERE i.ESTADO_AGRUPADO <> 'CERRADA'
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN ESTADO_AGRUPADO <> 'BLOQUEADA' THEN 'unflagged'
        WHEN open_blockers > 0 THEN 'waiting'
        WHEN missing_blockers > 0 THEN 'unknown'
        WHEN closed_blockers > 0 THEN 'can_resume'
        ELSE 'no_blocker'
    END AS verdict
FROM counted
WHERE ESTADO_AGRUPADO = 'BLOQUEADA' OR open_blockers > 0
