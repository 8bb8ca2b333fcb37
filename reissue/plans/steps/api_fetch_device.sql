SELECT * FROM last_answers('report-devicetype')
