-- Bytes of all values: texts in UTF-8, booleans 1, other values 8, missing ones 0.
WITH s AS (SELECT coalesce(strlen(transaction_id), 0)
                  + coalesce(strlen(sender_account), 0)
                  + coalesce(strlen(receiver_account), 0)
                  + coalesce(strlen(transaction_type), 0)
                  + coalesce(strlen(merchant_category), 0)
                  + coalesce(strlen(location), 0)
                  + coalesce(strlen(device_used), 0)
                  + coalesce(strlen(payment_channel), 0)
                  + coalesce(strlen(ip_address), 0)
                  + coalesce(strlen(device_hash), 0)
                  + CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE 8 END
                  + CASE WHEN time_since_last_transaction IS NULL OR isnan(time_since_last_transaction) THEN 0 ELSE 8 END
                  + CASE WHEN spending_deviation_score IS NULL OR isnan(spending_deviation_score) THEN 0 ELSE 8 END
                  + CASE WHEN geo_anomaly_score IS NULL OR isnan(geo_anomaly_score) THEN 0 ELSE 8 END
                  + CASE WHEN timestamp IS NULL THEN 0 ELSE 8 END
                  + CASE WHEN velocity_score IS NULL THEN 0 ELSE 8 END
                  + CASE WHEN is_fraud IS NULL THEN 0 ELSE 1 END AS b FROM txn_log)
SELECT CAST(sum(b) AS BIGINT) AS total_bytes, sum(b) / 1048576 AS total_mb, sum(b) / count(*) AS bytes_per_row FROM s
