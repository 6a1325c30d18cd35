-- Listing communities outside the configured list, exact case.
SELECT subreddit AS value, count(*) AS rows FROM listings
WHERE subreddit IS NOT NULL AND subreddit NOT IN (SELECT name FROM communities)
GROUP BY subreddit
