-- What each file's name says, and why it is unusable if it is.
SELECT *,
    CASE
        WHEN NOT ends_with(file_name, '.csv') THEN 'suffix'
        WHEN len(pieces) <> 6 THEN 'piece_count'
        WHEN NOT regexp_full_match(concat_ws('-', pieces[1], pieces[4], pieces[5], pieces[6]), '\d{1,9}(-\d{1,9}){3}')
            THEN 'not_integer'
        WHEN report_name NOT IN ('Fee-Earnings', 'Fee-Orders', 'Fee-DailyTrends') THEN 'unknown_report'
        WHEN refresh_date IS NULL OR year(refresh_date) NOT BETWEEN 1 AND 9999 THEN 'invalid_date'
    END AS reject_reason
FROM (
    SELECT *, string_split(file_name[:-5], '-') AS pieces, pieces[2] || '-' || pieces[3] AS report_name,
        TRY_CAST(pieces[1] AS INTEGER) AS data_year,
        try(make_date(pieces[4]::INTEGER, pieces[5]::INTEGER, pieces[6]::INTEGER)) AS refresh_date
    FROM drop_files
)
