-- Distinct reviews naming a transaction absent from the log.
WITH r AS (SELECT * FROM analyst_reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1)
SELECT review_id, transaction_id, action, analyst, reviewed_at FROM r
WHERE transaction_id NOT IN (SELECT transaction_id FROM txn_log WHERE transaction_id IS NOT NULL)
