SELECT 'product_group' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM product_group
UNION ALL
SELECT 'product_group' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM product_group
UNION ALL
SELECT 'firm_category' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM firm_category
UNION ALL
SELECT 'firm_category' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM firm_category
UNION ALL
SELECT 'bank' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM bank
UNION ALL
SELECT 'bank' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM bank
UNION ALL
SELECT 'product' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM product
UNION ALL
SELECT 'product' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM product
UNION ALL
SELECT 'product' AS table_name, 'count' AS column_name, count(*) FILTER (WHERE count IS NULL) AS violations FROM product
UNION ALL
SELECT 'product' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS violations FROM product
UNION ALL
SELECT 'product_product_group' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM product_product_group
UNION ALL
SELECT 'product_product_group' AS table_name, 'group_id' AS column_name, count(*) FILTER (WHERE group_id IS NULL) AS violations FROM product_product_group
UNION ALL
SELECT 'firm' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM firm
UNION ALL
SELECT 'firm' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM firm
UNION ALL
SELECT 'firm' AS table_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS violations FROM firm
UNION ALL
SELECT 'worker' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'initials' AS column_name, count(*) FILTER (WHERE initials IS NULL) AS violations FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'login' AS column_name, count(*) FILTER (WHERE login IS NULL) AS violations FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'password' AS column_name, count(*) FILTER (WHERE password IS NULL) AS violations FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'role_id' AS column_name, count(*) FILTER (WHERE role_id IS NULL) AS violations FROM worker
UNION ALL
SELECT 'product_order' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM product_order
UNION ALL
SELECT 'product_order' AS table_name, 'ipo_sd' AS column_name, count(*) FILTER (WHERE ipo_sd IS NULL) AS violations FROM product_order
UNION ALL
SELECT 'product_order' AS table_name, 'ipo_bank' AS column_name, count(*) FILTER (WHERE ipo_bank IS NULL) AS violations FROM product_order
UNION ALL
SELECT 'product_order' AS table_name, 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) AS violations FROM product_order
UNION ALL
SELECT 'product_order' AS table_name, 'payment_amount' AS column_name, count(*) FILTER (WHERE payment_amount IS NULL) AS violations FROM product_order
UNION ALL
SELECT 'product_order' AS table_name, 'bank_id' AS column_name, count(*) FILTER (WHERE bank_id IS NULL) AS violations FROM product_order
UNION ALL
SELECT 'product_order' AS table_name, 'accounter_id' AS column_name, count(*) FILTER (WHERE accounter_id IS NULL) AS violations FROM product_order
UNION ALL
SELECT 'product_order' AS table_name, 'firm_id' AS column_name, count(*) FILTER (WHERE firm_id IS NULL) AS violations FROM product_order
UNION ALL
SELECT 'delivery_note' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM delivery_note
UNION ALL
SELECT 'delivery_note' AS table_name, 'manager_id' AS column_name, count(*) FILTER (WHERE manager_id IS NULL) AS violations FROM delivery_note
UNION ALL
SELECT 'delivery_note' AS table_name, 'firm_id' AS column_name, count(*) FILTER (WHERE firm_id IS NULL) AS violations FROM delivery_note
UNION ALL
SELECT 'product_in_note' AS table_name, 'count' AS column_name, count(*) FILTER (WHERE count IS NULL) AS violations FROM product_in_note
UNION ALL
SELECT 'product_in_note' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS violations FROM product_in_note
UNION ALL
SELECT 'product_in_note' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM product_in_note
UNION ALL
SELECT 'product_in_note' AS table_name, 'note_id' AS column_name, count(*) FILTER (WHERE note_id IS NULL) AS violations FROM product_in_note
