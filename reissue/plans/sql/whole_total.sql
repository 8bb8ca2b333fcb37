-- A sum of integers that is 0 for none.
coalesce(sum($1), 0)::BIGINT
