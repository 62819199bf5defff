SELECT comment_id, CLAVE, FECHA_COMENTARIO, AUTOR_COMENTARIO, COMENTARIO
FROM readable_comments
WHERE CLAVE IN (SELECT CLAVE FROM portfolio_issues WHERE ESTADO_AGRUPADO <> 'CERRADA')
    AND FECHA_COMENTARIO >= TIMESTAMP '2024-01-11 12:00:00'
