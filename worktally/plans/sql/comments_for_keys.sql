SELECT comment_id, CLAVE, FECHA_COMENTARIO, AUTOR_COMENTARIO, COMENTARIO
FROM delivered_comments
WHERE CLAVE IN (SELECT CLAVE_BLOQUEO FROM blocker_report)
