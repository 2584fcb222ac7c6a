-- Latest review (ties: larger id) of each known transaction, action normalised.
WITH r AS (SELECT * FROM analyst_reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1),
t AS (SELECT DISTINCT transaction_id, is_fraud, timestamp AS txn_ts FROM txn_log),
k AS (SELECT r.review_id, r.transaction_id, lower(trim(r.action)) AS action, r.analyst, r.reviewed_at, t.is_fraud, t.txn_ts
      FROM r JOIN t USING (transaction_id) WHERE r.action IS NOT NULL)
SELECT transaction_id, review_id, action, analyst, reviewed_at, n_reviews, is_fraud FROM (
  SELECT *, count(*) OVER (PARTITION BY transaction_id) AS n_reviews,
         row_number() OVER (PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC) AS rn FROM k)
WHERE rn = 1
