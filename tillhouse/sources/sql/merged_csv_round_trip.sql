SELECT line_no, nullif(COLUMNS(* EXCLUDE (line_no)), '') AS '\0' FROM merged_records
