SELECT 'REGISTROS' AS tab_name, count(*) AS row_count, 27 AS column_count FROM issue_register
UNION ALL SELECT 'FASES', count(*), 27 FROM phase_matrix
UNION ALL SELECT 'BLOQUEOS', count(*), 13 FROM blocker_report
UNION ALL SELECT 'HBS', count(*), 13 FROM monthly_effort
UNION ALL SELECT 'COMENTARIOS_BLOQUEO', count(*), 4 FROM blocker_comments
