SELECT 'product_group' AS table_name, 'parent_group_id' AS column_name, count(*) AS violations FROM product_group x WHERE x.parent_group_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_group y WHERE y.id = x.parent_group_id)
UNION ALL
SELECT 'product_product_group' AS table_name, 'group_id' AS column_name, count(*) AS violations FROM product_product_group x WHERE x.group_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_group y WHERE y.id = x.group_id)
UNION ALL
SELECT 'product_product_group' AS table_name, 'product_id' AS column_name, count(*) AS violations FROM product_product_group x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product y WHERE y.id = x.product_id)
UNION ALL
SELECT 'product_in_note' AS table_name, 'product_id' AS column_name, count(*) AS violations FROM product_in_note x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product y WHERE y.id = x.product_id)
UNION ALL
SELECT 'firm' AS table_name, 'category_id' AS column_name, count(*) AS violations FROM firm x WHERE x.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM firm_category y WHERE y.id = x.category_id)
UNION ALL
SELECT 'worker' AS table_name, 'boss_id' AS column_name, count(*) AS violations FROM worker x WHERE x.boss_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM worker y WHERE y.id = x.boss_id)
UNION ALL
SELECT 'product_order' AS table_name, 'accounter_id' AS column_name, count(*) AS violations FROM product_order x WHERE x.accounter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM worker y WHERE y.id = x.accounter_id)
UNION ALL
SELECT 'delivery_note' AS table_name, 'manager_id' AS column_name, count(*) AS violations FROM delivery_note x WHERE x.manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM worker y WHERE y.id = x.manager_id)
UNION ALL
SELECT 'product_order' AS table_name, 'bank_id' AS column_name, count(*) AS violations FROM product_order x WHERE x.bank_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank y WHERE y.id = x.bank_id)
UNION ALL
SELECT 'product_order' AS table_name, 'firm_id' AS column_name, count(*) AS violations FROM product_order x WHERE x.firm_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM firm y WHERE y.id = x.firm_id)
UNION ALL
SELECT 'delivery_note' AS table_name, 'firm_id' AS column_name, count(*) AS violations FROM delivery_note x WHERE x.firm_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM firm y WHERE y.id = x.firm_id)
UNION ALL
SELECT 'product_in_note' AS table_name, 'note_id' AS column_name, count(*) AS violations FROM product_in_note x WHERE x.note_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM delivery_note y WHERE y.id = x.note_id)
