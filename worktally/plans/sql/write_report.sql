WITH printed AS (
    SELECT * REPLACE (
        strftime(INICIO, '%Y-%m-%d %H:%M:%S') AS INICIO,
        strftime(FIN, '%Y-%m-%d %H:%M:%S') AS FIN,
        strftime(LIMITE, '%Y-%m-%d %H:%M:%S') AS LIMITE,
        strftime(FECHA_ULTIMO_COMENTARIO, '%Y-%m-%d %H:%M:%S') AS FECHA_ULTIMO_COMENTARIO
    )
    FROM issue_register
)
SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM printed
