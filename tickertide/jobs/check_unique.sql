-- Post ids on more than one raw row.
SELECT id, count(*) AS n FROM raw_posts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
