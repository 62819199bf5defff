WITH waits AS (
    SELECT i.CLAVE, i.SOLUCION, PRIORIDAD, min(epoch_us(FECHA_COMENTARIO) - epoch_us(CREACION)) / 3600000000 AS wait
    FROM portfolio_issues i LEFT JOIN readable_comments c ON c.CLAVE = i.CLAVE AND FECHA_COMENTARIO >= CREACION
    WHERE CREACION IS NOT NULL
    GROUP BY ALL
)
SELECT SOLUCION, PRIORIDAD, count(*) AS issue_count, count(wait) AS answered_issues, avg(wait) AS mean_hours,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_hours,
    list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_hours
FROM waits
GROUP BY SOLUCION, PRIORIDAD
