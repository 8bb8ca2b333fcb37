-- The start of a day in UTC.
$1::TIMESTAMP AT TIME ZONE 'UTC'
