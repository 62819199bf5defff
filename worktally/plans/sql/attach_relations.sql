SELECT CLAVE, RELACIONES FROM portfolio_issues LEFT JOIN relation_summary USING (CLAVE)
