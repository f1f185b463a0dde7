-- Every row of the groups of the first 50 repeated IDs.
WITH seeds AS (
  SELECT id FROM group_members WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2 ORDER BY id LIMIT 50
), chosen AS (
  SELECT DISTINCT group_id FROM group_members WHERE group_id IS NOT NULL AND id IN (SELECT id FROM seeds)
)
SELECT id, group_id, loaded_at FROM group_members WHERE group_id IN (SELECT group_id FROM chosen)
