WITH newest AS (
    SELECT *, json_extract(document, '$.issues[*]') AS entries FROM good_pages
    QUALIFY response_id = max(response_id) OVER (PARTITION BY search_id, start_at)
), listed AS (
    SELECT response_id, search_id, start_at, unnest(entries) AS entry, unnest(range(len(entries)))::INTEGER AS page_pos
    FROM newest
)
SELECT response_id, page_pos, search_id, start_at + page_pos AS source_pos, entry ->> '$.key' AS CLAVE,
    entry ->> '$.fields.summary' AS TITULO, entry ->> '$.fields.status.name' AS ESTADO,
    entry ->> '$.fields.issuetype.name' AS TIPO
FROM listed
WHERE json_type(entry, '$.key') = 'VARCHAR' AND CLAVE <> ''
