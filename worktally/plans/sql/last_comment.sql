SELECT CLAVE, FECHA_ULTIMO_COMENTARIO, AUTOR_ULTIMO_COMENTARIO, ULTIMO_COMENTARIO
FROM portfolio_issues LEFT JOIN stream_last_comment USING (CLAVE)
