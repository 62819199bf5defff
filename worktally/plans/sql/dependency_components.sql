WITH RECURSIVE one_way AS (
    SELECT src, dst FROM dependencies WHERE src <> dst AND dst IN (SELECT CLAVE FROM exported_issues)
), both_ways AS (
    SELECT * FROM (SELECT src, dst FROM one_way UNION SELECT dst, src FROM one_way)
), least_key(node, component_key) USING KEY (node) AS (
    SELECT DISTINCT src, src FROM both_ways
    UNION ALL
    SELECT dst, min(news.component_key)
    FROM least_key news JOIN both_ways ON src = news.node JOIN recurring.least_key known ON known.node = dst
    WHERE news.component_key < known.component_key
    GROUP BY dst
)
SELECT CLAVE, component_key, count(*) OVER component AS component_size,
    count(DISTINCT SOLUCION) OVER component AS project_count,
    count(*) FILTER (ESTADO_AGRUPADO = 'BLOQUEADA') OVER component AS blocked_issues
FROM least_key JOIN exported_issues ON CLAVE = node
WINDOW component AS (PARTITION BY component_key)
