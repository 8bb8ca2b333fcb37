SELECT * FROM last_answers('report-timebased')
