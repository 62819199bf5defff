SELECT * EXCLUDE (snapshot) FROM snapshot_monthly_effort WHERE snapshot = 'exported'
