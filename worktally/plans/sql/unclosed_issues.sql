-- The exported issues of any project that are not closed.
SELECT * FROM exported_issues WHERE ESTADO_AGRUPADO <> 'CERRADA'
