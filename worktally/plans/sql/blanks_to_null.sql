SELECT source_pos, issue_key,
    if(COLUMNS(* EXCLUDE (source_pos, issue_key))::VARCHAR = '', NULL, COLUMNS(* EXCLUDE (source_pos, issue_key)))
FROM normalize_field_values
