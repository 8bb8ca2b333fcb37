-- The day that text spells, or null.
CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d') AND $1 >= '0001' THEN TRY_CAST($1 AS DATE) END
