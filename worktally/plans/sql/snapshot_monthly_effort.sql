-- The monthly effort of each snapshot, tasks without a site included.
SELECT snapshot, SOLUCION || coalesce(CENTRO, '') AS ID, SOLUCION, CENTRO, MES,
    coalesce(sum(remaining) FILTER (ESTADO_AGRUPADO = 'BACKLOG'), 0) AS BACKLOG,
    coalesce(sum(remaining) FILTER (ESTADO_AGRUPADO = 'BLOQUEADA'), 0) AS BLOQUEADA,
    coalesce(sum(remaining) FILTER (ESTADO_AGRUPADO = 'CERRADA'), 0) AS CERRADA,
    coalesce(sum(remaining) FILTER (ESTADO_AGRUPADO = 'EN_CURSO'), 0) AS EN_CURSO,
    coalesce(sum(remaining), 0) AS TOTAL_HBS_RESTANTES,
    coalesce(sum(estimated) FILTER (ESTADO_AGRUPADO = 'BACKLOG'), 0) AS BACKLOG_EST,
    coalesce(sum(estimated) FILTER (ESTADO_AGRUPADO = 'BLOQUEADA'), 0) AS BLOQUEADA_EST,
    coalesce(sum(estimated) FILTER (ESTADO_AGRUPADO = 'CERRADA'), 0) AS CERRADA_EST,
    coalesce(sum(estimated) FILTER (ESTADO_AGRUPADO = 'EN_CURSO'), 0) AS EN_CURSO_EST
FROM snapshot_task_days
GROUP BY ALL
