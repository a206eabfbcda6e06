SELECT firm_id, count(*) AS orders, CAST(sum(payment_amount) AS DECIMAL(20,2)) AS paid,
       count(DISTINCT bank_id) AS banks, min(order_date) AS first_date, max(order_date) AS last_date
FROM product_order GROUP BY firm_id
