SELECT DISTINCT line_seq, note_id, product_id, count, price FROM note_line_feed WHERE price < 0
