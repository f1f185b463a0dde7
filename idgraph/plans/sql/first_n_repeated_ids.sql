-- The 50 smallest repeated IDs, ranked.
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id, n AS n_rows FROM (
  SELECT id, count(*) AS n FROM group_members WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
  ORDER BY id LIMIT 50)
