SELECT count(*) AS receipts,
       count(*) FILTER (is_sentinel) AS sentinel_receipts,
       count(*) FILTER (time = 576) AS holdout_receipts,
       count(*) FILTER (time = 576 AND is_sentinel) AS holdout_sentinel_receipts,
       holdout_receipts / nullif(receipts, 0) AS holdout_share,
       sentinel_receipts / nullif(receipts, 0) AS sentinel_share,
       holdout_sentinel_receipts / nullif(holdout_receipts, 0) AS holdout_sentinel_share
FROM listed_receipts
