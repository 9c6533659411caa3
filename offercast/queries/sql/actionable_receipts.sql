-- The labelled receipts of offers that can be completed.
SELECT * FROM label_receipts SEMI JOIN prepare_offers USING (offer_id)
