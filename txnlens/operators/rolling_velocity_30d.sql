-- Count and finite-amount sum of the sender's transactions in [t - 30 days, t].
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT a.transaction_id, a.sender_account, count(*) AS count_30d,
       coalesce(sum(CASE WHEN isfinite(b.amount) THEN b.amount ELSE 0.0 END), 0.0) AS amount_30d
FROM d a JOIN d b ON a.sender_account = b.sender_account
  AND b.timestamp <= a.timestamp AND b.timestamp >= a.timestamp - INTERVAL 30 DAY
GROUP BY a.transaction_id, a.sender_account
