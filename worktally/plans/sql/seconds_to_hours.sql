SELECT CLAVE, HBS_ESTIMADAS, HBS_RESTANTES FROM exported_issues
