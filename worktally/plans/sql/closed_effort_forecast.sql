WITH months AS (
    SELECT SOLUCION, n, strftime(DATE '2023-01-01' + to_months(n::INTEGER), '%Y-%m') AS MES
    FROM (SELECT DISTINCT SOLUCION, unnest(range(1, 16)) AS n FROM monthly_effort_all_sites)
), series AS (
    SELECT SOLUCION, n, MES, coalesce(sum(CERRADA_EST), 0) AS delivered,
        coalesce(sum(BACKLOG_EST + BLOQUEADA_EST + EN_CURSO_EST), 0) AS planned_hours
    FROM months LEFT JOIN monthly_effort_all_sites USING (SOLUCION, MES)
    GROUP BY ALL
), trend AS (
    SELECT SOLUCION, avg(delivered) AS history_mean_hours, regr_slope(delivered, n) AS slope,
        regr_intercept(delivered, n) AS intercept
    FROM series
    WHERE n <= 12
    GROUP BY ALL
)
SELECT SOLUCION, MES, history_mean_hours,
    if(intercept + slope * n < 0.000001, 0, intercept + slope * n) AS forecast_hours, planned_hours
FROM series JOIN trend USING (SOLUCION)
WHERE n > 12
