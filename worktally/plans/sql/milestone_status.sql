WITH open_work AS (
    SELECT * FROM portfolio_issues
    WHERE TIPO = 'Tarea general' AND SUBTIPO IS DISTINCT FROM 'Hito' AND ESTADO_AGRUPADO <> 'CERRADA'
)
SELECT m.CLAVE, m.SOLUCION, m.CENTRO, m.FASE, m.ESTADO_AGRUPADO, m.FIN, count(w.CLAVE) AS open_tasks,
    count(*) FILTER (w.ESTADO_AGRUPADO = 'BLOQUEADA') AS blocked_tasks,
    coalesce(sum(w.remaining_seconds), 0) / 3600 AS open_hours, max(w.FIN) AS latest_end,
    coalesce(bool_or(w.FIN::DATE > m.FIN::DATE), false) AS at_risk
FROM portfolio_issues m LEFT JOIN open_work w USING (SOLUCION, CENTRO, FASE)
WHERE m.TIPO = 'Tarea general' AND m.SUBTIPO = 'Hito'
GROUP BY ALL
