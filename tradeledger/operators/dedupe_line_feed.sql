SELECT DISTINCT line_seq, note_id, product_id, count, price, entered_at FROM note_line_feed
