SELECT video_id, count(*) AS list_rows FROM video_list WHERE video_id <> '' GROUP BY video_id
