SELECT CLAVE, FECHA_COMENTARIO, AUTOR_COMENTARIO, COMENTARIO
FROM readable_comments
WHERE CLAVE IN (SELECT CLAVE_BLOQUEO FROM blocker_report) AND FECHA_COMENTARIO >= TIMESTAMP '2024-01-27 12:00:00'
