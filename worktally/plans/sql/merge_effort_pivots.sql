SELECT * EXCLUDE (ID, TOTAL_HBS_RESTANTES) FROM monthly_effort
