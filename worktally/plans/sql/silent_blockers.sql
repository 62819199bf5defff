WITH blockers AS (
    SELECT CLAVE_BLOQUEO, RESPONSABLE_BLOQUEO, SERVICIO_BLOQUEO, count(*) AS blocked_issues, INICIO_BLOQUEO
    FROM blocked_pairs
    WHERE blocker_state <> 'CERRADA'
    GROUP BY ALL
)
SELECT blockers.* EXCLUDE (INICIO_BLOQUEO), FECHA_ULTIMO_COMENTARIO AS last_comment_at,
    DATE '2024-02-10' - coalesce(last_comment_at, INICIO_BLOQUEO)::DATE AS silent_days
FROM blockers LEFT JOIN stream_last_comment ON CLAVE = CLAVE_BLOQUEO
WHERE CLAVE_BLOQUEO NOT IN (SELECT CLAVE FROM blocker_comments)
