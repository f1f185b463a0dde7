-- Rule groups of tax IDs, numbered within each enabled rule.
WITH rule1_k AS (SELECT tax_id AS member, full_name AS k0, birth_date AS k1 FROM id_records WHERE tax_id IS NOT NULL AND full_name IS NOT NULL AND birth_date IS NOT NULL AND coalesce((SELECT enabled FROM match_rules WHERE rule_name = 'RULE1'), false)),
rule2_k AS (SELECT tax_id AS member, email AS k0 FROM id_records WHERE tax_id IS NOT NULL AND email IS NOT NULL AND coalesce((SELECT enabled FROM match_rules WHERE rule_name = 'RULE2'), false)),
rule3_k AS (SELECT tax_id AS member, phone AS k0 FROM id_records WHERE tax_id IS NOT NULL AND phone IS NOT NULL AND coalesce((SELECT enabled FROM match_rules WHERE rule_name = 'RULE3'), false)),
rule4_k AS (SELECT tax_id AS member, full_name AS k0, father_name AS k1 FROM id_records WHERE tax_id IS NOT NULL AND full_name IS NOT NULL AND father_name IS NOT NULL AND coalesce((SELECT enabled FROM match_rules WHERE rule_name = 'RULE4'), false)),
rule5_k AS (SELECT tax_id AS member, full_name AS k0, address.line1 AS k1, address.postcode AS k2 FROM id_records WHERE tax_id IS NOT NULL AND full_name IS NOT NULL AND address.line1 IS NOT NULL AND address.postcode IS NOT NULL AND coalesce((SELECT enabled FROM match_rules WHERE rule_name = 'RULE5'), false)),
rule6_k AS (SELECT tax_id AS member, gender AS k0, birth_date AS k1 FROM id_records WHERE tax_id IS NOT NULL AND gender IS NOT NULL AND birth_date IS NOT NULL AND coalesce((SELECT enabled FROM match_rules WHERE rule_name = 'RULE6'), false))
SELECT DISTINCT k.member AS id, s.group_id FROM rule1_k k JOIN (SELECT *, 'RULE1_' || row_number() OVER (ORDER BY first, k0, k1) AS group_id FROM (SELECT k0, k1, min(member) AS first FROM rule1_k GROUP BY k0, k1 HAVING count(DISTINCT member) >= 2)) s ON k.k0 = s.k0 AND k.k1 = s.k1
UNION ALL
SELECT DISTINCT k.member AS id, s.group_id FROM rule2_k k JOIN (SELECT *, 'RULE2_' || row_number() OVER (ORDER BY first, k0) AS group_id FROM (SELECT k0, min(member) AS first FROM rule2_k GROUP BY k0 HAVING count(DISTINCT member) >= 2)) s ON k.k0 = s.k0
UNION ALL
SELECT DISTINCT k.member AS id, s.group_id FROM rule3_k k JOIN (SELECT *, 'RULE3_' || row_number() OVER (ORDER BY first, k0) AS group_id FROM (SELECT k0, min(member) AS first FROM rule3_k GROUP BY k0 HAVING count(DISTINCT member) >= 2)) s ON k.k0 = s.k0
UNION ALL
SELECT DISTINCT k.member AS id, s.group_id FROM rule4_k k JOIN (SELECT *, 'RULE4_' || row_number() OVER (ORDER BY first, k0, k1) AS group_id FROM (SELECT k0, k1, min(member) AS first FROM rule4_k GROUP BY k0, k1 HAVING count(DISTINCT member) >= 2)) s ON k.k0 = s.k0 AND k.k1 = s.k1
UNION ALL
SELECT DISTINCT k.member AS id, s.group_id FROM rule5_k k JOIN (SELECT *, 'RULE5_' || row_number() OVER (ORDER BY first, k0, k1, k2) AS group_id FROM (SELECT k0, k1, k2, min(member) AS first FROM rule5_k GROUP BY k0, k1, k2 HAVING count(DISTINCT member) >= 2)) s ON k.k0 = s.k0 AND k.k1 = s.k1 AND k.k2 = s.k2
UNION ALL
SELECT DISTINCT k.member AS id, s.group_id FROM rule6_k k JOIN (SELECT *, 'RULE6_' || row_number() OVER (ORDER BY first, k0, k1) AS group_id FROM (SELECT k0, k1, min(member) AS first FROM rule6_k GROUP BY k0, k1 HAVING count(DISTINCT member) >= 2)) s ON k.k0 = s.k0 AND k.k1 = s.k1
