-- The fields of a line. An empty line has none.
CASE WHEN $1 = '' THEN []::VARCHAR[] ELSE string_split($1, ',') END
