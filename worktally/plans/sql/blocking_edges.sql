SELECT * FROM extract_relations WHERE RELACION = 'Depende de'
