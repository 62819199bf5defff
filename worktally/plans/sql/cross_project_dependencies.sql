WITH links AS (
    SELECT SOLUCION, split_part(dst, '-', 1) AS blocking_project, src, dst, remaining_seconds,
        row_number() OVER (PARTITION BY src, blocking_project) = 1 AS first_of_issue
    FROM open_dependencies JOIN portfolio_issues ON CLAVE = src
    WHERE blocking_project <> SOLUCION
), totals AS (
    SELECT links.SOLUCION, blocking_project, category AS blocking_category, count(*) AS link_count,
        count(DISTINCT src) AS waiting_issues, count(DISTINCT dst) AS blocking_issues,
        coalesce(sum(remaining_seconds) FILTER (first_of_issue), 0) / 3600 AS waiting_hours
    FROM links LEFT JOIN scan_projects p ON p.SOLUCION = blocking_project
    GROUP BY ALL
)
SELECT t.*, back.SOLUCION IS NOT NULL AS mutual
FROM totals t LEFT JOIN totals back ON back.SOLUCION = t.blocking_project AND back.blocking_project = t.SOLUCION
