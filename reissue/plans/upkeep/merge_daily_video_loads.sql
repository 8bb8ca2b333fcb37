-- Works out the whole table after each load from all rows loaded by then.
SELECT load_time AS wh_loaded_at,
    count(*) FILTER (first_load = load_time) AS keys_inserted,
    count(*) FILTER (first_load < load_time AND winning_load = load_time) AS keys_updated,
    count(*) FILTER (last_load = load_time AND winning_load < load_time) AS keys_ignored,
    count(*) AS table_keys, whole_total(as_integer(views)) AS table_views
FROM (
    SELECT load_time, min(wh_loaded_at) AS first_load, max(wh_loaded_at) AS last_load,
        arg_max(wh_loaded_at, recency) AS winning_load, arg_max_null(views, recency) AS views
    FROM ranked_daily_video(raw_daily_video)
    JOIN (SELECT DISTINCT wh_loaded_at AS load_time FROM raw_daily_video) ON wh_loaded_at <= load_time
    GROUP BY load_time, video_id, day
)
GROUP BY load_time
