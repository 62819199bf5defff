WITH marked AS (
    SELECT *, FECHA_COMENTARIO > lag(FECHA_COMENTARIO) OVER in_order + INTERVAL 60 MINUTE AS after_silence
    FROM readable_comments
    WINDOW in_order AS (PARTITION BY CLAVE ORDER BY FECHA_COMENTARIO, comment_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY CLAVE ORDER BY FECHA_COMENTARIO) AS burst FROM marked
)
SELECT CLAVE, min(FECHA_COMENTARIO) AS first_at, max(FECHA_COMENTARIO) AS last_at, count(*) AS comment_count,
    count(DISTINCT login) AS author_count
FROM numbered
GROUP BY CLAVE, burst
