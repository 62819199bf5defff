SELECT source_pos, CLAVE, TITULO FROM portfolio_issues ORDER BY source_pos
