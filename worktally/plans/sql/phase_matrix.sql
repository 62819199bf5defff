SELECT * EXCLUDE (snapshot) FROM snapshot_phase_matrix WHERE snapshot = 'exported'
