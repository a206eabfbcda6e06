SELECT id, name, price FROM product WHERE price <= 0
