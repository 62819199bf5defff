WITH parsed AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS document FROM comment_payloads
), newest AS (
    SELECT issue_key, json_extract(document, '$.comments[*]') AS entries FROM parsed
    WHERE http_status = 200 AND json_type(document, '$.comments') = 'ARRAY'
    QUALIFY request_id = max(request_id) OVER (PARTITION BY issue_key)
), listed AS (
    SELECT *, entry ->> '$.created' AS created
    FROM (SELECT issue_key, unnest(entries) AS entry, unnest(range(len(entries)))::INTEGER AS comment_pos FROM newest)
)
SELECT issue_key AS CLAVE, comment_pos,
    CASE
        WHEN created LIKE '0000%' THEN NULL
        WHEN regexp_full_match(created, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
            THEN TRY_CAST(created AS TIMESTAMP)
        WHEN regexp_full_match(created, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)')
            THEN make_timestamp(epoch_us(TRY_CAST(created AS TIMESTAMPTZ)))
    END AS FECHA_COMENTARIO,
    entry ->> '$.author.displayName' AS AUTOR_COMENTARIO, entry ->> '$.body' AS COMENTARIO
FROM listed
WHERE FECHA_COMENTARIO IS NOT NULL
