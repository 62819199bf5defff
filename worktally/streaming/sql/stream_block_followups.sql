SELECT update_id, v.CLAVE, changed_at, count(comment_id) AS followup_count, min(FECHA_COMENTARIO) AS first_followup_at
FROM issue_versions v
LEFT JOIN readable_comments c
    ON c.CLAVE = v.CLAVE AND FECHA_COMENTARIO BETWEEN changed_at AND changed_at + INTERVAL 48 HOUR
WHERE update_id IS NOT NULL AND state = 'BLOQUEADA'
GROUP BY ALL
