WITH RECURSIVE staffing AS (
    SELECT p.SOLUCION, min(nullif(codigo_canal, '')) AS channel
    FROM projects_in_category p JOIN project_channels c ON c.solucion = p.SOLUCION
    GROUP BY ALL
    HAVING channel IS NOT NULL
), entries AS (
    SELECT channel, '2024-02' AS MES, 0::DOUBLE AS overdue, 0::DOUBLE AS planned, 0::DOUBLE AS capacity FROM staffing
    UNION ALL
    SELECT channel, '2024-02', HBS_RESTANTES, 0, 0 FROM overdue_work JOIN staffing USING (SOLUCION)
    UNION ALL
    SELECT channel, MES, 0, HBS_RESTANTES_PRORR, 0
    FROM effort_slices JOIN staffing USING (SOLUCION)
    WHERE ESTADO_AGRUPADO <> 'CERRADA'
    UNION ALL
    SELECT codigo_canal, mes, 0, 0,
        if(regexp_full_match(hbs_capacidad, '-?\d+(\.\d+)?'), TRY_CAST(hbs_capacidad AS DOUBLE), 0)
    FROM channel_capacity
    WHERE codigo_canal IN (SELECT channel FROM staffing) AND regexp_full_match(mes, '\d{4}-(0[1-9]|1[0-2])')
), monthly AS MATERIALIZED (
    SELECT channel, MES, sum(overdue) AS overdue, sum(planned) AS planned, sum(capacity) AS capacity
    FROM entries
    GROUP BY ALL
), carried (channel, month_start, last_month, carried_in, planned_hours, capacity_hours, carried_out) AS (
    SELECT channel, DATE '2024-01-01', max(MES), 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, sum(overdue)
    FROM monthly
    GROUP BY channel
    UNION ALL
    SELECT channel, month_start, last_month, brought, added, staffed,
        if(brought + added - staffed < 0.000001, 0, brought + added - staffed)
    FROM (
        SELECT c.channel, (c.month_start + INTERVAL 1 MONTH)::DATE AS month_start, last_month, carried_out AS brought,
            coalesce(planned, 0) AS added, coalesce(capacity, 0) AS staffed
        FROM carried c
        LEFT JOIN monthly m ON m.channel = c.channel AND m.MES = strftime(c.month_start + INTERVAL 1 MONTH, '%Y-%m')
        WHERE strftime(c.month_start, '%Y-%m') < last_month
    )
)
SELECT channel AS CODIGO_CANAL, strftime(month_start, '%Y-%m') AS MES, carried_in, planned_hours, capacity_hours,
    carried_out
FROM carried
WHERE month_start >= DATE '2024-02-01'
