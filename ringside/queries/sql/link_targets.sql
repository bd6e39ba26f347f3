-- RFC 3986, section 5.2: split both addresses, choose each part, then remove the dot segments.
WITH split AS (
    SELECT *, [
        regexp_extract(address,
            '(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?',
            ['scheme', 'host', 'path', 'query', 'fragment'])
        FOR address IN [@strip(href), parent_url]] AS parts,
        parts[1] AS link, parts[2] AS base
    FROM found_links),
chosen AS (
    SELECT *,
        link.scheme != '' OR link.host != '' AS has_host,
        lower(CASE WHEN link.scheme != '' THEN link.scheme ELSE base.scheme END) AS scheme,
        CASE WHEN has_host THEN link.host ELSE base.host END AS host,
        CASE
            WHEN has_host OR link.path LIKE '/%' THEN link.path
            WHEN link.path = '' THEN base.path
            ELSE regexp_replace(base.path, '/[^/]*$', '') || '/' || link.path END AS path,
        CASE WHEN has_host OR link.path != '' OR link.query != '' THEN link.query ELSE base.query
            END AS query
    FROM split),
joined AS (
    SELECT *, CASE WHEN href IS NOT NULL AND scheme IN ('http:', 'https:')
            AND regexp_matches(host, '^//[^:]') THEN concat(
        scheme, host,
        list_reduce(string_split(regexp_replace(path, '(/\.\.?)$', '\1/'), '/'),
            lambda done, segment: CASE segment
                WHEN '.' THEN done
                WHEN '..' THEN regexp_replace(done, '/[^/]*$', '')
                ELSE done || '/' || segment END),
        nullif(query, '?'), nullif(link.fragment, '#')) END AS url
    FROM chosen)
SELECT link_id, found_at, parent_url, pos, url, @key(url) AS url_key FROM joined
