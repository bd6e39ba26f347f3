SELECT unnest(['json', 'parquet']) AS format, * EXCLUDE (html), sha256(html) AS html_sha256
FROM fetched_pages
