-- Each comment with a readable time, once.
SELECT DISTINCT * FROM delivered_comments WHERE FECHA_COMENTARIO IS NOT NULL
