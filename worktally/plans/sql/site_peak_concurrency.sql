WITH site_days AS (
    SELECT CENTRO, work_day, count(*) AS active, count(*) FILTER (work_day = INICIO_PRORR) AS starting,
        max(count(*)) OVER (PARTITION BY CENTRO) AS peak
    FROM task_days
    WHERE CENTRO IS NOT NULL
    GROUP BY CENTRO, work_day
)
SELECT CENTRO, sum(starting)::BIGINT AS task_count, peak AS peak_tasks,
    min(work_day) FILTER (active = peak) AS first_peak_day, count(*) FILTER (active = peak) AS peak_days,
    count(*) AS busy_days
FROM site_days
GROUP BY CENTRO, peak
