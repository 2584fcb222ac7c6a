-- Transactions per inactivity bucket.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
med AS (SELECT quantile_cont(time_since_last_transaction, 0.5) AS m FROM d WHERE NOT is_fraud AND time_since_last_transaction IS NOT NULL AND NOT isnan(time_since_last_transaction)),
g AS (SELECT transaction_id, CASE WHEN time_since_last_transaction IS NULL OR isnan(time_since_last_transaction) THEN 1 ELSE 0 END AS is_first_transaction,
             CASE WHEN time_since_last_transaction IS NULL OR isnan(time_since_last_transaction) THEN (SELECT m FROM med) ELSE time_since_last_transaction END AS gap_filled
      FROM d),
b AS (SELECT *, CASE WHEN gap_filled IS NULL OR isnan(gap_filled) OR gap_filled < 0 OR gap_filled = 'inf'::DOUBLE THEN 'nan'
                     WHEN gap_filled < 30 THEN 'recent' WHEN gap_filled < 180 THEN 'moderate' WHEN gap_filled < 365 THEN 'dormant'
                     ELSE 'long_dormant' END AS dormancy_bucket FROM g)
SELECT dormancy_bucket, count(*) AS n, count(*) * 100.0 / sum(count(*)) OVER () AS pct FROM b GROUP BY dormancy_bucket
