WITH placed AS (
    SELECT c.*, coalesce(h.state, 'UNKNOWN') AS state
    FROM readable_comments c
    LEFT JOIN issue_state_history h ON h.CLAVE = c.CLAVE AND coalesce(h.valid_from, '-infinity') <= c.FECHA_COMENTARIO
    WHERE c.FECHA_COMENTARIO >= TIMESTAMP '2024-01-13' AND c.SOLUCION IN (SELECT SOLUCION FROM projects_in_category)
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY spell_no DESC) = 1
)
SELECT SOLUCION, state, count(*) AS comment_count, count(DISTINCT CLAVE) AS issue_count,
    count(DISTINCT login) AS author_count
FROM placed
GROUP BY ALL
