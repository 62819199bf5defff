SELECT * EXCLUDE (snapshot) FROM snapshot_monthly_effort WHERE snapshot = 'updated' AND CENTRO IS NOT NULL
