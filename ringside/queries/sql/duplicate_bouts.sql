SELECT fight_link, min(fight_link) OVER bout AS bout_link, date, count(*) OVER bout AS n_links
FROM published_fights
WHERE date IS NOT NULL AND name_1 IS NOT NULL AND name_2 IS NOT NULL
WINDOW bout AS (PARTITION BY date, list_sort([name_1, name_2]))
QUALIFY n_links > 1
