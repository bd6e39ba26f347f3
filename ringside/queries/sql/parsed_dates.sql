SELECT fight_link, date AS date_text, day AS date, form FROM dated_fights
