-- Both snapshots of the issues of the portfolio.
SELECT * FROM issue_snapshots WHERE SOLUCION IN (SELECT SOLUCION FROM projects_in_category)
