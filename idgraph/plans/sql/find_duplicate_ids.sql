-- Tax IDs merged through shared rule groups.
WITH RECURSIVE rule1_k AS (SELECT tax_id AS member, full_name AS k0, birth_date AS k1 FROM id_records WHERE tax_id IS NOT NULL AND full_name IS NOT NULL AND birth_date IS NOT NULL AND coalesce((SELECT enabled FROM match_rules WHERE rule_name = 'RULE1'), false)),
rule2_k AS (SELECT tax_id AS member, email AS k0 FROM id_records WHERE tax_id IS NOT NULL AND email IS NOT NULL AND coalesce((SELECT enabled FROM match_rules WHERE rule_name = 'RULE2'), false)),
rule3_k AS (SELECT tax_id AS member, phone AS k0 FROM id_records WHERE tax_id IS NOT NULL AND phone IS NOT NULL AND coalesce((SELECT enabled FROM match_rules WHERE rule_name = 'RULE3'), false)),
rule4_k AS (SELECT tax_id AS member, full_name AS k0, father_name AS k1 FROM id_records WHERE tax_id IS NOT NULL AND full_name IS NOT NULL AND father_name IS NOT NULL AND coalesce((SELECT enabled FROM match_rules WHERE rule_name = 'RULE4'), false)),
rule5_k AS (SELECT tax_id AS member, full_name AS k0, address.line1 AS k1, address.postcode AS k2 FROM id_records WHERE tax_id IS NOT NULL AND full_name IS NOT NULL AND address.line1 IS NOT NULL AND address.postcode IS NOT NULL AND coalesce((SELECT enabled FROM match_rules WHERE rule_name = 'RULE5'), false)),
rule6_k AS (SELECT tax_id AS member, gender AS k0, birth_date AS k1 FROM id_records WHERE tax_id IS NOT NULL AND gender IS NOT NULL AND birth_date IS NOT NULL AND coalesce((SELECT enabled FROM match_rules WHERE rule_name = 'RULE6'), false)),
star AS (
SELECT k.member AS a, s.first AS b FROM rule1_k k JOIN (SELECT k0, k1, min(member) AS first FROM rule1_k GROUP BY k0, k1 HAVING count(DISTINCT member) >= 2) s ON k.k0 = s.k0 AND k.k1 = s.k1
UNION ALL
SELECT k.member AS a, s.first AS b FROM rule2_k k JOIN (SELECT k0, min(member) AS first FROM rule2_k GROUP BY k0 HAVING count(DISTINCT member) >= 2) s ON k.k0 = s.k0
UNION ALL
SELECT k.member AS a, s.first AS b FROM rule3_k k JOIN (SELECT k0, min(member) AS first FROM rule3_k GROUP BY k0 HAVING count(DISTINCT member) >= 2) s ON k.k0 = s.k0
UNION ALL
SELECT k.member AS a, s.first AS b FROM rule4_k k JOIN (SELECT k0, k1, min(member) AS first FROM rule4_k GROUP BY k0, k1 HAVING count(DISTINCT member) >= 2) s ON k.k0 = s.k0 AND k.k1 = s.k1
UNION ALL
SELECT k.member AS a, s.first AS b FROM rule5_k k JOIN (SELECT k0, k1, k2, min(member) AS first FROM rule5_k GROUP BY k0, k1, k2 HAVING count(DISTINCT member) >= 2) s ON k.k0 = s.k0 AND k.k1 = s.k1 AND k.k2 = s.k2
UNION ALL
SELECT k.member AS a, s.first AS b FROM rule6_k k JOIN (SELECT k0, k1, min(member) AS first FROM rule6_k GROUP BY k0, k1 HAVING count(DISTINCT member) >= 2) s ON k.k0 = s.k0 AND k.k1 = s.k1
),
edges AS (SELECT a, b FROM star WHERE a <> b UNION SELECT b, a FROM star WHERE a <> b),
nodes AS (SELECT a AS node FROM star UNION SELECT b FROM star),
lab(node, comp) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.b, min(l.comp) FROM lab l JOIN edges e ON e.a = l.node JOIN recurring.lab r ON r.node = e.b
  GROUP BY e.b, r.comp HAVING min(l.comp) < r.comp
)
SELECT node AS id, comp AS canonical_id, CAST(dense_rank() OVER (ORDER BY comp) AS INTEGER) AS cluster_id FROM lab
