WITH loads AS (
    SELECT SOLUCION, CLAVE_BLOQUEO, TITULO_BLOQUEO, DIAS, count(*) AS blocked_issues,
        count(DISTINCT CENTRO) AS blocked_sites, coalesce(sum(remaining_seconds), 0) AS held
    FROM blocked_pairs
    WHERE blocker_state <> 'CERRADA'
    GROUP BY ALL
)
SELECT SOLUCION,
    row_number() OVER (PARTITION BY SOLUCION ORDER BY held DESC, blocked_issues DESC, CLAVE_BLOQUEO)::INTEGER
        AS blocker_rank,
    CLAVE_BLOQUEO, TITULO_BLOQUEO, DIAS, blocked_issues, blocked_sites, held / 3600 AS blocked_hours
FROM loads
QUALIFY blocker_rank <= 10
