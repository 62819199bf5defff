WITH days AS (
    SELECT DATE '2024-01-13' + n::INTEGER AS as_of_day, as_of_day + INTERVAL 12 HOUR AS noon
    FROM range(0, 29, 7) weekly(n)
), windows AS (
    SELECT as_of_day, SOLUCION, ESTADO_AGRUPADO, HBS_ESTIMADAS, HBS_RESTANTES,
        if(ESTADO_AGRUPADO = 'CERRADA', INICIO::DATE, greatest(INICIO::DATE, as_of_day)) AS first_day,
        FIN::DATE - first_day + 1 AS day_count
    FROM days JOIN issue_versions ON coalesce(changed_at <= noon, true) AND coalesce(replaced_at > noon, true)
    WHERE NOT is_deleted AND SOLUCION IN (SELECT SOLUCION FROM projects_in_category)
        AND TIPO = 'Tarea general' AND SUBTIPO IS DISTINCT FROM 'Hito'
        AND CENTRO IS NOT NULL AND INICIO IS NOT NULL AND FIN IS NOT NULL AND HBS_ESTIMADAS IS NOT NULL
)
SELECT as_of_day, SOLUCION, strftime(first_day + n::INTEGER, '%Y-%m') AS MES,
    coalesce(sum(HBS_RESTANTES / day_count), 0) AS remaining_hours,
    coalesce(sum(HBS_RESTANTES / day_count) FILTER (ESTADO_AGRUPADO = 'BLOQUEADA'), 0) AS blocked_hours,
    sum(HBS_ESTIMADAS / day_count) AS estimated_hours
FROM (SELECT *, unnest(range(day_count)) AS n FROM windows)
GROUP BY ALL
