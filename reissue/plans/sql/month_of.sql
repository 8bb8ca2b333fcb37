-- The first day of a day's month.
date_trunc('month', $1)::DATE
