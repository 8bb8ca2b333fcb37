WITH numbered AS (
    SELECT *, split_part(source_csv, '-', 1) AS data_year,
        dense_rank() OVER (PARTITION BY data_year ORDER BY refresh_date, source_csv) AS file_no,
        row_number() OVER (PARTITION BY source_csv, refresh_date, payload) AS copy_no
    FROM referral_rows WHERE table_name = 'raw_commissions'
),
matched AS (
    SELECT *, lag(file_no) OVER (PARTITION BY data_year, payload, copy_no ORDER BY file_no) = file_no - 1 AS is_kept
    FROM numbered
),
per_file AS (
    SELECT data_year, file_no, source_csv, refresh_date, count(*) AS n, count(*) FILTER (is_kept) AS rows_kept,
        money_total(as_amount(payload[11])) AS commission
    FROM matched GROUP BY ALL
)
SELECT source_csv, refresh_date, lag(source_csv) OVER files AS previous_csv, rows_kept, n - rows_kept AS rows_added,
    lag(n, 1, 0) OVER files - rows_kept AS rows_removed,
    (commission - lag(commission, 1, 0) OVER files)::DECIMAL(20, 2) AS commission_change
FROM per_file
WINDOW files AS (PARTITION BY data_year ORDER BY file_no)
