SELECT 'product_group' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM product_group WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'firm_category' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM firm_category WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'bank' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM bank WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'product' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM product WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'firm' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM firm WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'worker' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM worker WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'product_order' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM product_order WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'delivery_note' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM delivery_note WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'product_group' AS table_name, 'name' AS column_name, CAST(name AS VARCHAR) AS value, count(*) AS occurrences FROM product_group WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'firm_category' AS table_name, 'name' AS column_name, CAST(name AS VARCHAR) AS value, count(*) AS occurrences FROM firm_category WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'bank' AS table_name, 'name' AS column_name, CAST(name AS VARCHAR) AS value, count(*) AS occurrences FROM bank WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'product' AS table_name, 'name' AS column_name, CAST(name AS VARCHAR) AS value, count(*) AS occurrences FROM product WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'firm' AS table_name, 'name' AS column_name, CAST(name AS VARCHAR) AS value, count(*) AS occurrences FROM firm WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
