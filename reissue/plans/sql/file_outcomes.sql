-- What the append-only load does with each file.
SELECT *,
    CASE WHEN target_table IS NULL THEN 'bad_name' WHEN rows_before > 0 THEN 'already_loaded'
        ELSE coalesce(fault, 'loaded') END AS status
FROM (
    SELECT *,
        (SELECT count(*) FROM referral_rows WHERE table_name = target_table AND source_csv = file_name) AS rows_before
    FROM drop_files LEFT JOIN judged_files USING (file_id, file_name)
)
