SELECT CLAVE, FASE, phase_no FROM exported_issues
