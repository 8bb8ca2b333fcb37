-- A sum of amounts that is 0 for none.
coalesce(sum($1), 0)::DECIMAL(20, 2)
