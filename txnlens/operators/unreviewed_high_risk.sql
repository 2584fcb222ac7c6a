-- HIGH-tier transactions without any review carrying an action.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
s AS (SELECT *, least(greatest(CASE WHEN time_since_last_transaction IS NULL OR isnan(time_since_last_transaction) THEN 0.0
                 WHEN time_since_last_transaction > 180 THEN 35.0 WHEN time_since_last_transaction > 90 THEN 20.0
                 WHEN time_since_last_transaction > 30 THEN 10.0 ELSE 0.0 END
          + CASE WHEN amount IS NULL OR isnan(amount) THEN 5.0 WHEN amount > 500 THEN 25.0 WHEN amount > 200 THEN 15.0 ELSE 5.0 END
          + CASE WHEN hour(timestamp) < 6 OR hour(timestamp) > 22 THEN 20.0 ELSE 5.0 END, 1.0), 99.9) AS score FROM d)
SELECT transaction_id, timestamp, sender_account, amount, score FROM s
WHERE score > 70 AND transaction_id NOT IN (SELECT transaction_id FROM analyst_reviews WHERE action IS NOT NULL AND transaction_id IS NOT NULL)
