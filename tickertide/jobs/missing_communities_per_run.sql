-- Configured communities with no row in a run.
SELECT r.run_id, c.name
FROM (SELECT DISTINCT run_id FROM listings) r, communities c
WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.run_id = r.run_id AND lower(l.subreddit) = lower(c.name))
