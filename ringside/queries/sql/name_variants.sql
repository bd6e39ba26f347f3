-- DuckDB's levenshtein counts bytes, so one edit is stated by dropping a character instead.
WITH named AS (
    SELECT fighter, lower(fighter) AS spelling, count(*) AS bouts FROM fighter_bouts GROUP BY ALL),
shortened AS (
    SELECT spelling, place, left(spelling, place) || substr(spelling, place + 2) AS rest
    FROM (SELECT DISTINCT spelling, unnest(range(length(spelling))) AS place FROM named)),
near AS (
    SELECT x.spelling AS a, y.spelling AS b FROM shortened x JOIN shortened y USING (place, rest)
    UNION SELECT spelling, rest FROM shortened
    UNION SELECT rest, spelling FROM shortened)
SELECT x.fighter AS name_a, y.fighter AS name_b, (a != b)::INT AS distance,
    x.bouts AS bouts_a, y.bouts AS bouts_b
FROM near JOIN named x ON x.spelling = a JOIN named y ON y.spelling = b
WHERE x.fighter < y.fighter
