SELECT DISTINCT CLAVE_BLOQUEO, INICIO_BLOQUEO, DIAS FROM blocked_pairs
