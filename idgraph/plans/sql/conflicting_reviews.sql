-- Pairs decided both same and different.
SELECT least(tax_id_a, tax_id_b) AS id_low, greatest(tax_id_a, tax_id_b) AS id_high,
       count(*) FILTER (WHERE decision = 'same') AS n_same,
       count(*) FILTER (WHERE decision = 'different') AS n_different
FROM review_decisions WHERE tax_id_a <> tax_id_b GROUP BY 1, 2
HAVING count(*) FILTER (WHERE decision = 'same') > 0 AND count(*) FILTER (WHERE decision = 'different') > 0
