WITH spread AS (
    SELECT SOLUCION, FECHA_COMENTARIO, unnest(range(14))::INTEGER AS days_back FROM readable_comments
    WHERE SOLUCION IN (SELECT SOLUCION FROM projects_in_category)
)
SELECT SOLUCION, (FECHA_COMENTARIO::DATE - days_back)::TIMESTAMP AS window_start,
    (FECHA_COMENTARIO::DATE - days_back + 14)::TIMESTAMP AS window_end,
    count(*) AS comment_count, max(FECHA_COMENTARIO) AS last_comment_at
FROM spread
GROUP BY ALL
