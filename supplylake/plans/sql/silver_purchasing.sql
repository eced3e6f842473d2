SELECT * EXCLUDE (total_cost) FROM purchases
