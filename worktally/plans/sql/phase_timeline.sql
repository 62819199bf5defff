WITH phases AS (
    SELECT SOLUCION, CENTRO, FASE, phase_no, count(*) AS task_count,
        count(*) FILTER (ESTADO_AGRUPADO = 'CERRADA') AS closed_tasks,
        coalesce(sum(estimated_seconds) FILTER (ESTADO_AGRUPADO = 'CERRADA'), 0) / nullif(sum(estimated_seconds), 0)
            AS closed_share,
        min(INICIO)::DATE AS first_day, max(FIN)::DATE AS last_day
    FROM portfolio_issues
    WHERE TIPO = 'Tarea general' AND CENTRO IS NOT NULL AND phase_no IS NOT NULL
    GROUP BY ALL
)
SELECT *, first_day - lag(last_day) OVER (PARTITION BY SOLUCION, CENTRO ORDER BY phase_no) AS gap_days,
    coalesce(phase_no = min(phase_no) FILTER (closed_tasks < task_count) OVER (PARTITION BY SOLUCION, CENTRO), false)
        AS is_current
FROM phases
