-- The smallest token of the membership graph.
SELECT min(node) AS node FROM (
  SELECT id AS node FROM group_members WHERE id IS NOT NULL AND group_id IS NOT NULL
  UNION ALL
  SELECT group_id FROM group_members WHERE id IS NOT NULL AND group_id IS NOT NULL)
HAVING min(node) IS NOT NULL
