-- The recorded requests for listed videos.
SELECT * FROM first_replies
WHERE report_name IN ('report-timebased', 'report-devicetype')
    AND video_id IN (SELECT video_id FROM video_list WHERE video_id <> '')
