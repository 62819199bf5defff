SELECT SOLUCION, project_id, project_name FROM scan_projects WHERE category = 'ROLLOUT'
