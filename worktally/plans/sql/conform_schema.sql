SELECT NULL::BIGINT AS response_id, NULL::INTEGER AS page_pos, COLUMNS(* EXCLUDE (source_pos))::VARCHAR
FROM rename_columns
