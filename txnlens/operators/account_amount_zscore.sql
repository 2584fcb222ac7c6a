-- Amount z-score against the sender's finite amounts (sample deviation).
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
s AS (SELECT sender_account, count(amount) FILTER (WHERE isfinite(amount)) AS n_sender,
             avg(amount) FILTER (WHERE isfinite(amount)) AS m, stddev_samp(amount) FILTER (WHERE isfinite(amount)) AS sd
      FROM d GROUP BY sender_account)
SELECT transaction_id, sender_account, n_sender,
       CASE WHEN isfinite(amount) AND n_sender >= 2 AND sd > 0 THEN (amount - m) / sd END AS amount_z
FROM d JOIN s USING (sender_account)
