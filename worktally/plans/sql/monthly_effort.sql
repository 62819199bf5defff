SELECT * FROM monthly_effort_all_sites WHERE CENTRO IS NOT NULL
