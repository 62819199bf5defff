SELECT ESTADO_AGRUPADO, count(*) AS issue_count FROM exported_issues GROUP BY ALL
