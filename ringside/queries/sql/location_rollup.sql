WITH located AS (
    SELECT *, coalesce(location, 'Unknown') AS venue, string_split(venue, ',')[-1] AS country
    FROM published_fights),
placed AS (
    SELECT *, unnest(['location', 'country', 'all']) AS level,
        unnest([venue, @strip(country), 'All']) AS place
    FROM located)
SELECT level, place,
    count(DISTINCT (date, venue)) FILTER (date IS NOT NULL) AS n_events,
    count(*) AS n_fights,
    len(list_distinct(list(name_1) || list(name_2))) AS n_fighters,
    sum(kd_1 + kd_2)::BIGINT AS knockdowns
FROM placed
GROUP BY ALL
