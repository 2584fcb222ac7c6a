-- Median gap of the non-fraud distinct transactions (null and NaN left out).
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT count(time_since_last_transaction) AS n, quantile_cont(time_since_last_transaction, 0.5) AS median
FROM d WHERE NOT is_fraud AND time_since_last_transaction IS NOT NULL AND NOT isnan(time_since_last_transaction)
