SELECT * FROM customer_spend
