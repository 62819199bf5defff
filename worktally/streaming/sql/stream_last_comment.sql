SELECT CLAVE, count(*) OVER (PARTITION BY CLAVE) AS comment_count, FECHA_COMENTARIO AS FECHA_ULTIMO_COMENTARIO,
    AUTOR_COMENTARIO AS AUTOR_ULTIMO_COMENTARIO, COMENTARIO AS ULTIMO_COMENTARIO
FROM readable_comments
QUALIFY row_number() OVER (PARTITION BY CLAVE ORDER BY FECHA_COMENTARIO DESC, comment_id DESC) = 1
