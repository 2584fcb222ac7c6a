-- Activity of a sender in the 30 days from each transaction that ends a gap of 180 days or more.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT a.transaction_id, a.sender_account, a.timestamp, a.time_since_last_transaction AS dormant_days, count(*) AS n_tx,
       coalesce(sum(b.amount) FILTER (isfinite(b.amount)), 0.0) AS total_amount,
       count(*) FILTER (b.is_fraud) AS n_fraud, count(DISTINCT b.receiver_account) AS n_receivers
FROM d a JOIN d b ON a.sender_account = b.sender_account
  AND b.timestamp >= a.timestamp AND b.timestamp <= a.timestamp + INTERVAL 30 DAY
WHERE isfinite(a.time_since_last_transaction) AND a.time_since_last_transaction >= 180
GROUP BY ALL
