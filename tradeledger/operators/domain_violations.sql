SELECT 'product_group' AS table_name, 'name' AS column_name, id, CAST(length(name) AS INTEGER) AS length FROM product_group WHERE length(name) > 255
UNION ALL
SELECT 'product_group' AS table_name, 'description' AS column_name, id, CAST(length(description) AS INTEGER) AS length FROM product_group WHERE length(description) > 255
UNION ALL
SELECT 'firm_category' AS table_name, 'name' AS column_name, id, CAST(length(name) AS INTEGER) AS length FROM firm_category WHERE length(name) > 255
UNION ALL
SELECT 'bank' AS table_name, 'name' AS column_name, id, CAST(length(name) AS INTEGER) AS length FROM bank WHERE length(name) > 255
UNION ALL
SELECT 'bank' AS table_name, 'site' AS column_name, id, CAST(length(site) AS INTEGER) AS length FROM bank WHERE length(site) > 255
UNION ALL
SELECT 'bank' AS table_name, 'bic' AS column_name, id, CAST(length(bic) AS INTEGER) AS length FROM bank WHERE length(bic) > 255
UNION ALL
SELECT 'product' AS table_name, 'name' AS column_name, id, CAST(length(name) AS INTEGER) AS length FROM product WHERE length(name) > 255
UNION ALL
SELECT 'product' AS table_name, 'articul' AS column_name, id, CAST(length(articul) AS INTEGER) AS length FROM product WHERE length(articul) > 255
UNION ALL
SELECT 'product' AS table_name, 'creator' AS column_name, id, CAST(length(creator) AS INTEGER) AS length FROM product WHERE length(creator) > 255
UNION ALL
SELECT 'product' AS table_name, 'charachteristic' AS column_name, id, CAST(length(charachteristic) AS INTEGER) AS length FROM product WHERE length(charachteristic) > 255
UNION ALL
SELECT 'firm' AS table_name, 'name' AS column_name, id, CAST(length(name) AS INTEGER) AS length FROM firm WHERE length(name) > 255
UNION ALL
SELECT 'firm' AS table_name, 'address' AS column_name, id, CAST(length(address) AS INTEGER) AS length FROM firm WHERE length(address) > 255
UNION ALL
SELECT 'firm' AS table_name, 'phone' AS column_name, id, CAST(length(phone) AS INTEGER) AS length FROM firm WHERE length(phone) > 255
UNION ALL
SELECT 'firm' AS table_name, 'license' AS column_name, id, CAST(length(license) AS INTEGER) AS length FROM firm WHERE length(license) > 255
UNION ALL
SELECT 'firm' AS table_name, 'requisites' AS column_name, id, CAST(length(requisites) AS INTEGER) AS length FROM firm WHERE length(requisites) > 255
UNION ALL
SELECT 'worker' AS table_name, 'initials' AS column_name, id, CAST(length(initials) AS INTEGER) AS length FROM worker WHERE length(initials) > 255
UNION ALL
SELECT 'worker' AS table_name, 'tin' AS column_name, id, CAST(length(tin) AS INTEGER) AS length FROM worker WHERE length(tin) > 255
UNION ALL
SELECT 'worker' AS table_name, 'passport' AS column_name, id, CAST(length(passport) AS INTEGER) AS length FROM worker WHERE length(passport) > 255
UNION ALL
SELECT 'worker' AS table_name, 'phone' AS column_name, id, CAST(length(phone) AS INTEGER) AS length FROM worker WHERE length(phone) > 255
UNION ALL
SELECT 'worker' AS table_name, 'login' AS column_name, id, CAST(length(login) AS INTEGER) AS length FROM worker WHERE length(login) > 255
UNION ALL
SELECT 'worker' AS table_name, 'password' AS column_name, id, CAST(length(password) AS INTEGER) AS length FROM worker WHERE length(password) > 255
UNION ALL
SELECT 'product_order' AS table_name, 'ipo_sd' AS column_name, id, CAST(length(ipo_sd) AS INTEGER) AS length FROM product_order WHERE length(ipo_sd) > 255
UNION ALL
SELECT 'product_order' AS table_name, 'ipo_bank' AS column_name, id, CAST(length(ipo_bank) AS INTEGER) AS length FROM product_order WHERE length(ipo_bank) > 255
