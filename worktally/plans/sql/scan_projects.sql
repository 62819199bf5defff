SELECT project_key AS SOLUCION, project_id, project_name, project_category.name AS category FROM projects
