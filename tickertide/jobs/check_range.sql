-- Captured rows with negative engagement.
SELECT run_id, fetch_seq, id, coalesce(score, 0) + coalesce(num_comments, 0) AS engagement
FROM listings WHERE coalesce(score, 0) + coalesce(num_comments, 0) < 0
