SELECT * EXCLUDE (purch_currency) FROM purchases
