-- Rows per non-null ID, repeats counted.
SELECT id, count(*) AS n FROM group_members WHERE id IS NOT NULL GROUP BY id
