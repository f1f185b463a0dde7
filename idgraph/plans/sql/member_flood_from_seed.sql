-- Tokens linked to the smallest token, with the shortest chain length.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT id, group_id FROM group_members WHERE id IS NOT NULL AND group_id IS NOT NULL
), edges AS (
  SELECT id AS a, group_id AS b FROM pairs UNION SELECT group_id, id FROM pairs
), seed AS (SELECT min(a) AS node FROM edges),
dist(node, d) USING KEY (node) AS (
  SELECT node, 0 FROM seed WHERE node IS NOT NULL
  UNION
  SELECT e.b, min(l.d) + 1 FROM dist l JOIN edges e ON e.a = l.node
  LEFT JOIN recurring.dist r ON r.node = e.b
  GROUP BY e.b, r.d HAVING r.d IS NULL OR min(l.d) + 1 < r.d
)
SELECT node, CAST(d AS INTEGER) AS hops FROM dist
