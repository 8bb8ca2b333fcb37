-- The lines that the append-only load adds.
SELECT * FROM sound_lines WHERE file_id IN (SELECT file_id FROM file_outcomes WHERE status = 'loaded')
