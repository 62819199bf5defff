-- Every comment row, typed.
SELECT comment_id, issue_key AS CLAVE, split_part(issue_key, '-', 1) AS SOLUCION,
    CASE
        WHEN created LIKE '0000%' THEN NULL
        WHEN regexp_full_match(created, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
            THEN TRY_CAST(created AS TIMESTAMP)
        WHEN regexp_full_match(created, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)')
            THEN make_timestamp(epoch_us(TRY_CAST(created AS TIMESTAMPTZ)))
    END AS FECHA_COMENTARIO,
    author.display_name AS AUTOR_COMENTARIO, author.name AS login, body AS COMENTARIO
FROM issue_comments
