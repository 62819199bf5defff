SELECT i.CLAVE, ESTADO_AGRUPADO, FECHA_ULTIMO_COMENTARIO, AUTOR_ULTIMO_COMENTARIO, ULTIMO_COMENTARIO
FROM portfolio_issues i LEFT JOIN last_comment c ON c.CLAVE = if(i.ESTADO_AGRUPADO = 'BLOQUEADA', i.CLAVE, NULL)
