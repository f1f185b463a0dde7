-- IDs found in two or more rows.
SELECT id, count(*) AS n FROM group_members WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
