SELECT comment_id, CLAVE, FECHA_COMENTARIO, AUTOR_COMENTARIO, COMENTARIO, blocked_issues
FROM readable_comments
JOIN (SELECT CLAVE_BLOQUEO, count(DISTINCT CLAVE) AS blocked_issues FROM blocker_report GROUP BY ALL)
    ON CLAVE = CLAVE_BLOQUEO
WHERE FECHA_COMENTARIO >= TIMESTAMP '2024-01-27 12:00:00'
