-- The exported issues of the portfolio.
SELECT * FROM exported_issues WHERE SOLUCION IN (SELECT SOLUCION FROM projects_in_category)
