-- Latest decision per unordered reviewed pair.
SELECT least(tax_id_a, tax_id_b) AS id_low, greatest(tax_id_a, tax_id_b) AS id_high,
       arg_max(decision, (decided_at, review_id)) AS decision, count(*) AS n_reviews
FROM review_decisions WHERE decision IS NOT NULL AND tax_id_a <> tax_id_b GROUP BY 1, 2
