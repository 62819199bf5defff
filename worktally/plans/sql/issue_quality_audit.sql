WITH checked AS (
    SELECT CLAVE, SOLUCION, TIPO = 'Tarea general' AS task, [
        if(CLAVE IN (SELECT issue_key FROM issues GROUP BY ALL HAVING count(*) > 1), 'repeated_key', NULL),
        if(SOLUCION NOT IN (SELECT project_key FROM projects), 'unknown_project', NULL),
        if(list_bool_or([time_texts[n] <> '' AND times[n] IS NULL FOR n IN [1, 2, 3]]), 'unreadable_date', NULL),
        if(FIN::DATE < INICIO::DATE, 'inverted_dates', NULL),
        if(ESTADO_AGRUPADO = 'CERRADA' AND HBS_RESTANTES > 0, 'closed_with_remaining', NULL),
        if(task AND CENTRO IS NULL, 'no_site', NULL),
        if(task AND (INICIO IS NULL OR FIN IS NULL), 'no_dates', NULL),
        if(task AND HBS_ESTIMADAS IS NULL, 'no_estimate', NULL),
        if(task AND CLAVE_MCMI IS NULL, 'no_work_code', NULL),
        if(task AND phase_no IS NULL, 'unknown_phase', NULL)
    ] AS rules
    FROM exported_issues
)
SELECT * FROM (SELECT CLAVE, SOLUCION, unnest(rules) AS rule_name FROM checked) WHERE rule_name IS NOT NULL
