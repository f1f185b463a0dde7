-- IDs clustered through shared groups and pairs judged the same, with the contradicted pairs of each cluster.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT id, group_id FROM group_members WHERE id IS NOT NULL AND group_id IS NOT NULL
), outcome AS (
  SELECT least(tax_id_a, tax_id_b) AS id_low, greatest(tax_id_a, tax_id_b) AS id_high,
         arg_max(decision, (decided_at, review_id)) AS decision
  FROM review_decisions WHERE decision IS NOT NULL AND tax_id_a <> tax_id_b GROUP BY 1, 2
), star AS (
  SELECT p.id AS a, f.first AS b FROM pairs p
  JOIN (SELECT group_id, min(id) AS first FROM pairs GROUP BY group_id) f USING (group_id)
  UNION SELECT id_low, id_high FROM outcome WHERE decision = 'same'
), edges AS (SELECT a, b FROM star WHERE a <> b UNION SELECT b, a FROM star WHERE a <> b),
nodes AS (SELECT a AS node FROM star UNION SELECT b FROM star),
lab(node, comp) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.b, min(l.comp) FROM lab l JOIN edges e ON e.a = l.node JOIN recurring.lab r ON r.node = e.b
  GROUP BY e.b, r.comp HAVING min(l.comp) < r.comp
), conflicts AS (
  SELECT x.comp, count(*) AS n FROM outcome o JOIN lab x ON x.node = o.id_low JOIN lab y ON y.node = o.id_high
  WHERE o.decision = 'different' AND x.comp = y.comp GROUP BY x.comp
)
SELECT node AS id, lab.comp AS canonical_id, count(*) OVER (PARTITION BY lab.comp) AS n_ids, coalesce(n, 0) AS n_conflicts
FROM lab LEFT JOIN conflicts ON conflicts.comp = lab.comp
