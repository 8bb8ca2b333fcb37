SELECT *, sum(num_rows) OVER (PARTITION BY table_name)::BIGINT AS table_rows
FROM (
    SELECT table_name, year(as_event_date(event_text))::INTEGER AS event_year,
        count(*) AS num_rows, max(refresh_date) AS latest_refresh_date
    FROM referral_rows GROUP BY ALL
)
