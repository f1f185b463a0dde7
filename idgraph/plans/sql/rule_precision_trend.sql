-- Reviewed pairs sharing a group, counted per rule prefix and month of the latest decision.
WITH outcome AS (
  SELECT least(tax_id_a, tax_id_b) AS id_low, greatest(tax_id_a, tax_id_b) AS id_high,
         arg_max(decision, (decided_at, review_id)) AS decision,
         CAST(date_trunc('month', max(decided_at)) AS DATE) AS month
  FROM review_decisions WHERE decision IS NOT NULL AND tax_id_a <> tax_id_b GROUP BY 1, 2
), shared AS (
  SELECT DISTINCT o.*, CASE WHEN strpos(a.group_id, '_') > 0 THEN regexp_extract(a.group_id, '^(.*)_[^_]*$', 1) ELSE a.group_id END AS rule
  FROM outcome o JOIN group_members a ON a.id = o.id_low JOIN group_members b ON b.id = o.id_high AND b.group_id = a.group_id
  WHERE o.decision IN ('same', 'different')
), counted AS (
  SELECT rule, month, count(*) FILTER (WHERE decision = 'same') AS n_same,
         count(*) FILTER (WHERE decision = 'different') AS n_different
  FROM shared GROUP BY rule, month
)
SELECT *, n_same / (n_same + n_different) AS precision FROM counted
