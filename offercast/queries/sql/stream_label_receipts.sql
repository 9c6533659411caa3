SELECT * FROM label_receipts
