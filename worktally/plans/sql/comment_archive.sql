SELECT DISTINCT comment_id, CLAVE, strftime(FECHA_COMENTARIO, '%Y-%m') AS MES, FECHA_COMENTARIO,
    login AS author_login, AUTOR_COMENTARIO, COMENTARIO, FECHA_COMENTARIO IS NULL AS quarantined
FROM delivered_comments
