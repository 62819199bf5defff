WITH subjects AS (
    SELECT TIPO_SERVICIO, ESTADO_AGRUPADO = 'CERRADA' AS resolved,
        if(ESTADO_AGRUPADO = 'CERRADA', RESOLUCION::DATE, DATE '2024-02-10') - CREACION::DATE AS age_days
    FROM exported_issues
    WHERE CLAVE IN (SELECT dst FROM dependencies) AND age_days >= 0
), steps AS (
    SELECT event.TIPO_SERVICIO, event.age_days, count(*) AS at_risk,
        count(*) FILTER (s.resolved AND s.age_days = event.age_days) AS resolved_count
    FROM (SELECT DISTINCT TIPO_SERVICIO, age_days FROM subjects WHERE resolved) event
    JOIN subjects s ON s.TIPO_SERVICIO IS NOT DISTINCT FROM event.TIPO_SERVICIO AND s.age_days >= event.age_days
    GROUP BY event.TIPO_SERVICIO, event.age_days
)
SELECT *, product(1 - resolved_count / at_risk) OVER (PARTITION BY TIPO_SERVICIO ORDER BY age_days) AS still_open_share
FROM steps
