-- Listing rows whose id is not in the manifest of their own landing hour.
WITH parted AS (
  SELECT id, subreddit, title, selftext, score, num_comments, stickied, permalink, created_utc, run_id, fetched_at, fetch_seq, listing_rank,
         DATE '1970-01-01' + CAST(floor(epoch_us(fetched_at) / 86400000000) AS INTEGER) AS ingest_date,
         lpad(CAST(CAST(floor(epoch_us(fetched_at) / 3600000000) AS BIGINT) % 24 AS VARCHAR), 2, '0') AS hour
  FROM listings
), seen AS (
  SELECT DISTINCT ingest_date, hour, id FROM (
    SELECT ingest_date, hour,
           regexp_replace(line, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS id
    FROM manifests) WHERE id <> ''
)
SELECT p.* FROM parted p
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.ingest_date = p.ingest_date AND s.hour = p.hour AND s.id = p.id)
