-- The day of an event date, or null.
CASE WHEN regexp_full_match($1, '.{10}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN as_day($1[:10]) END
