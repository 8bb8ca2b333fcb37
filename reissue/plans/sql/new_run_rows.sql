-- The rows of the sound runs that are not loaded yet.
SELECT * FROM sound_run_rows WHERE rows_before = 0
