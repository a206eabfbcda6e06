SELECT n.id AS note_id, n.firm_id, n.order_date, n.payment_date IS NOT NULL AS paid
FROM delivery_note n WHERE NOT EXISTS (SELECT 1 FROM product_in_note l WHERE l.note_id = n.id)
