SELECT CLAVE, SOLUCION, CENTRO, RESPONSABLE_SERVICIO, ESTADO_AGRUPADO, FIN, HBS_RESTANTES,
    DATE '2024-02-10' - FIN::DATE AS days_overdue, row_number() OVER ranking AS project_rank,
    sum(coalesce(remaining_seconds, 0)) OVER ranking / 3600 AS running_hours
FROM portfolio_issues
WHERE TIPO = 'Tarea general' AND ESTADO_AGRUPADO <> 'CERRADA' AND FIN::DATE < DATE '2024-02-10'
WINDOW ranking AS (PARTITION BY SOLUCION ORDER BY FIN::DATE, CLAVE)
