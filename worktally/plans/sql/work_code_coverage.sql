WITH held AS (
    SELECT SOLUCION, CENTRO, CLAVE_MCMI, count(*) AS n FROM portfolio_issues
    WHERE CENTRO IS NOT NULL AND CLAVE_MCMI IS NOT NULL
    GROUP BY ALL
), sites AS (
    SELECT *, count(*) OVER (PARTITION BY SOLUCION) AS project_sites FROM (SELECT DISTINCT SOLUCION, CENTRO FROM held)
), codes AS (
    SELECT SOLUCION, CLAVE_MCMI, count(*) AS sites_with_code FROM held GROUP BY ALL
)
SELECT SOLUCION, CENTRO, CLAVE_MCMI, if(n > 1, 'duplicate', 'missing') AS finding, coalesce(n, 0) AS issue_count,
    sites_with_code, project_sites
FROM sites JOIN codes USING (SOLUCION) LEFT JOIN held USING (SOLUCION, CENTRO, CLAVE_MCMI)
WHERE n > 1 OR (n IS NULL AND sites_with_code > project_sites / 2)
