SELECT * EXCLUDE (snapshot) FROM snapshot_blocker_report WHERE snapshot = 'exported'
