WITH words AS (
    SELECT CLAVE, comment_id, FECHA_COMENTARIO, unnest(regexp_extract_all(COMENTARIO, '[A-Za-z0-9_-]+')) AS word
    FROM readable_comments
    WHERE CLAVE IN (SELECT CLAVE FROM issues_in_state)
)
SELECT words.CLAVE, word AS mentioned_key, named.ESTADO_AGRUPADO AS mentioned_state,
    count(DISTINCT comment_id) AS comment_count, max(FECHA_COMENTARIO) AS last_mentioned_at
FROM words
JOIN exported_issues named ON named.CLAVE = word
ANTI JOIN extract_relations ON CLAVE_ORIGEN = words.CLAVE AND CLAVE_DESTINO = word
WHERE word <> words.CLAVE
GROUP BY ALL
