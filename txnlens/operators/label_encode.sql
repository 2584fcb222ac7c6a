-- Code of each value's text (null as 'nan') in the column's sorted distinct texts.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
med AS (SELECT quantile_cont(time_since_last_transaction, 0.5) AS m FROM d WHERE NOT is_fraud AND time_since_last_transaction IS NOT NULL AND NOT isnan(time_since_last_transaction)),
g AS (SELECT transaction_id, CASE WHEN time_since_last_transaction IS NULL OR isnan(time_since_last_transaction) THEN 1 ELSE 0 END AS is_first_transaction,
             CASE WHEN time_since_last_transaction IS NULL OR isnan(time_since_last_transaction) THEN (SELECT m FROM med) ELSE time_since_last_transaction END AS gap_filled
      FROM d),
b AS (SELECT *, CASE WHEN gap_filled IS NULL OR isnan(gap_filled) OR gap_filled < 0 OR gap_filled = 'inf'::DOUBLE THEN 'nan'
                     WHEN gap_filled < 30 THEN 'recent' WHEN gap_filled < 180 THEN 'moderate' WHEN gap_filled < 365 THEN 'dormant'
                     ELSE 'long_dormant' END AS dormancy_bucket FROM g),
t AS (SELECT d.transaction_id, transaction_type, merchant_category, location, device_used, payment_channel, dormancy_bucket
      FROM d JOIN b USING (transaction_id))
SELECT transaction_id, CAST(dense_rank() OVER (ORDER BY coalesce(transaction_type, 'nan')) - 1 AS INTEGER) AS transaction_type_enc, CAST(dense_rank() OVER (ORDER BY coalesce(merchant_category, 'nan')) - 1 AS INTEGER) AS merchant_category_enc, CAST(dense_rank() OVER (ORDER BY coalesce(location, 'nan')) - 1 AS INTEGER) AS location_enc, CAST(dense_rank() OVER (ORDER BY coalesce(device_used, 'nan')) - 1 AS INTEGER) AS device_used_enc,
       CAST(dense_rank() OVER (ORDER BY coalesce(payment_channel, 'nan')) - 1 AS INTEGER) AS payment_channel_enc, CAST(dense_rank() OVER (ORDER BY coalesce(dormancy_bucket, 'nan')) - 1 AS INTEGER) AS dormancy_bucket_enc
FROM t
