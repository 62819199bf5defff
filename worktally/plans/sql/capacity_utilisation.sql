WITH channels AS (
    SELECT solucion AS project, min(nullif(codigo_canal, '')) AS channel FROM project_channels GROUP BY ALL
), capacities AS (
    SELECT codigo_canal AS channel, mes AS month_text,
        sum(if(regexp_full_match(hbs_capacidad, '-?\d+(\.\d+)?'), hbs_capacidad::DECIMAL(30, 10), 0))::DOUBLE
            AS capacity
    FROM channel_capacity
    GROUP BY ALL
)
SELECT SOLUCION, CENTRO, MES, TOTAL_HBS_RESTANTES, channels.channel AS CODIGO_CANAL, capacity AS HBS_CAPACIDAD,
    100 * TOTAL_HBS_RESTANTES / nullif(capacity, 0) AS HBS_RESTANTES_PCT,
    sum(HBS_RESTANTES_PCT) OVER (PARTITION BY channels.channel, MES) AS channel_pct
FROM monthly_effort
LEFT JOIN channels ON project = SOLUCION
LEFT JOIN capacities ON capacities.channel = channels.channel AND month_text = MES
