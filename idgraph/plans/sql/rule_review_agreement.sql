-- Reviewed pairs (same or different) sharing a group, counted per rule prefix.
WITH outcome AS (
  SELECT least(tax_id_a, tax_id_b) AS id_low, greatest(tax_id_a, tax_id_b) AS id_high,
         arg_max(decision, (decided_at, review_id)) AS decision
  FROM review_decisions WHERE decision IS NOT NULL AND tax_id_a <> tax_id_b GROUP BY 1, 2
), m AS (
  SELECT DISTINCT id, group_id FROM group_members WHERE id IS NOT NULL AND group_id IS NOT NULL
), shared AS (
  SELECT DISTINCT o.id_low, o.id_high, o.decision,
         CASE WHEN strpos(a.group_id, '_') > 0 THEN regexp_extract(a.group_id, '^(.*)_[^_]*$', 1) ELSE a.group_id END AS rule
  FROM outcome o JOIN m a ON a.id = o.id_low JOIN m b ON b.id = o.id_high AND b.group_id = a.group_id
  WHERE o.decision IN ('same', 'different')
)
SELECT rule, count(*) FILTER (WHERE decision = 'same') AS n_same,
       count(*) FILTER (WHERE decision = 'different') AS n_different
FROM shared GROUP BY rule
