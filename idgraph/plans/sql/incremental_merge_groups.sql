-- Every token with the smallest token of its cluster over all batches.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT id, group_id FROM group_members WHERE id IS NOT NULL AND group_id IS NOT NULL
), edges AS (
  SELECT id AS a, group_id AS b FROM pairs UNION SELECT group_id, id FROM pairs
), nodes AS (SELECT DISTINCT a AS node FROM edges),
lab(node, comp) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.b, min(l.comp)
  FROM lab l JOIN edges e ON e.a = l.node JOIN recurring.lab r ON r.node = e.b
  GROUP BY e.b, r.comp HAVING min(l.comp) < r.comp
)
SELECT node, comp AS first_node FROM lab
