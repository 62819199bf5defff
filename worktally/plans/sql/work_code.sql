SELECT CLAVE, DESCRIPCION, CLAVE_MCMI FROM exported_issues
