-- Ticker-like tokens of each raw row in text order.
SELECT id, ingest_date,
       regexp_extract_all(upper(replace(coalesce(title, '') || ' ' || coalesce(selftext, ''), 'ß', 'ss')),
                          '\b[A-Z]{1,5}\b') AS tickers
FROM raw_posts
