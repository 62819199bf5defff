SELECT * EXCLUDE (ID) FROM phase_matrix
