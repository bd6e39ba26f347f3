SELECT * REPLACE (
    regexp_replace(@strip(location), '@S+', ' ', 'g') AS location,
    regexp_replace(@strip(referee), '@S+', ' ', 'g') AS referee,
    regexp_replace(@strip(details), '@S+', ' ', 'g') AS details,
    regexp_replace(@strip(name_1), '@S+', ' ', 'g') AS name_1,
    regexp_replace(@strip(name_2), '@S+', ' ', 'g') AS name_2,
    regexp_replace(@strip(stage_name_1), '@S+', ' ', 'g') AS stage_name_1,
    regexp_replace(@strip(stage_name_2), '@S+', ' ', 'g') AS stage_name_2)
FROM raw_fights
