SELECT * REPLACE (coalesce(referee, 'Unknown') AS referee) FROM fights_with_nulls
