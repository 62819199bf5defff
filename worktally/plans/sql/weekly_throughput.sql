WITH kept AS (
    SELECT SOLUCION, date_trunc('week', CREACION)::DATE AS opened,
        if(ESTADO_AGRUPADO = 'CERRADA', date_trunc('week', RESOLUCION)::DATE, NULL) AS closed,
        (epoch_us(RESOLUCION) - epoch_us(CREACION)) / 86400e6 AS lead_days
    FROM portfolio_issues
    WHERE CREACION IS NOT NULL AND (ESTADO_AGRUPADO <> 'CERRADA' OR RESOLUCION >= CREACION)
), weeks AS (
    SELECT SOLUCION, unnest(generate_series(first_week, last_week, INTERVAL 7 DAY))::DATE AS week_start
    FROM (SELECT SOLUCION, min(opened) AS first_week FROM kept GROUP BY ALL),
        (SELECT max(coalesce(closed, opened)) AS last_week FROM kept)
)
SELECT SOLUCION, week_start, count(*) FILTER (opened = week_start) AS created_issues,
    count(*) FILTER (closed = week_start) AS resolved_issues,
    count(*) FILTER (opened <= week_start AND coalesce(closed > week_start, true)) AS open_issues,
    avg(lead_days) FILTER (closed = week_start) AS mean_lead_days
FROM weeks JOIN kept USING (SOLUCION)
GROUP BY SOLUCION, week_start
