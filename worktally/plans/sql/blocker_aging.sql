WITH ages AS (
    SELECT SERVICIO_BLOQUEO, RESPONSABLE_BLOQUEO, count(*) AS blocker_count, median(DIAS) AS median_days,
        max(DIAS) AS max_days
    FROM (SELECT DISTINCT SERVICIO_BLOQUEO, RESPONSABLE_BLOQUEO, CLAVE_BLOQUEO, DIAS FROM blocked_pairs)
    GROUP BY ALL
), waits AS (
    SELECT SERVICIO_BLOQUEO AS service, RESPONSABLE_BLOQUEO AS holder, count(*) AS blocked_issues,
        coalesce(sum(remaining_seconds), 0) / 3600 AS blocked_hours
    FROM (SELECT DISTINCT SERVICIO_BLOQUEO, RESPONSABLE_BLOQUEO, CLAVE, remaining_seconds FROM blocked_pairs)
    GROUP BY ALL
)
SELECT SERVICIO_BLOQUEO, RESPONSABLE_BLOQUEO, blocker_count, blocked_issues, blocked_hours, median_days, max_days
FROM ages
JOIN waits ON service IS NOT DISTINCT FROM SERVICIO_BLOQUEO AND holder IS NOT DISTINCT FROM RESPONSABLE_BLOQUEO
