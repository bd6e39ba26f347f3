SELECT
    @present(fight_link) AS fight_link,
    day::TIMESTAMP AS date,
    @present(location) AS location,
    @present(method) AS method,
    @count(round) AS round
FROM dated_fights
