-- The current rows, with empty text as null.
SELECT nullif(COLUMNS(* EXCLUDE (wh_loaded_at, source_csv, refresh_date)), ''), source_csv, refresh_date
FROM current_of($1)
