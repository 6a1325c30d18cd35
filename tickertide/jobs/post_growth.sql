WITH seen AS (
  SELECT id, run_id, min(fetch_seq) AS fetch_seq, arg_min(fetched_at, fetch_seq) AS fetched_at,
         arg_min(score + num_comments, fetch_seq) AS engagement, arg_min(listing_rank, fetch_seq) AS listing_rank
  FROM listings WHERE score IS NOT NULL AND num_comments IS NOT NULL GROUP BY id, run_id
), stepped AS (
  SELECT *, (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w)) / 3600000000.0 AS hours,
         engagement - lag(engagement) OVER w AS gain,
         row_number() OVER w AS n, count(*) OVER (PARTITION BY id) AS runs
  FROM seen WINDOW w AS (PARTITION BY id ORDER BY fetched_at, fetch_seq)
)
SELECT id, count(*) AS runs, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, min(listing_rank) AS best_rank,
       max(engagement) FILTER (n = 1) AS first_engagement, max(engagement) FILTER (n = runs) AS last_engagement,
       max(CASE WHEN hours > 0 THEN gain / hours END) AS peak_rate
FROM stepped GROUP BY id
