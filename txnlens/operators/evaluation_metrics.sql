-- Confusion counts of tier HIGH against the label and the rank-sum AUC of the score.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
p AS (SELECT *, CASE WHEN time_since_last_transaction IS NULL OR isnan(time_since_last_transaction) THEN 0.0
                 WHEN time_since_last_transaction > 180 THEN 35.0 WHEN time_since_last_transaction > 90 THEN 20.0
                 WHEN time_since_last_transaction > 30 THEN 10.0 ELSE 0.0 END AS dp,
            CASE WHEN amount IS NULL OR isnan(amount) THEN 5.0 WHEN amount > 500 THEN 25.0 WHEN amount > 200 THEN 15.0 ELSE 5.0 END AS ap,
            CASE WHEN hour(timestamp) < 6 OR hour(timestamp) > 22 THEN 20.0 ELSE 5.0 END AS tp FROM d),
s AS (SELECT *, least(greatest(dp + ap + tp, 1.0), 99.9) AS score FROM p),
sc AS (SELECT *, CASE WHEN score > 70 THEN 'HIGH' WHEN score > 40 THEN 'MEDIUM' ELSE 'LOW' END AS tier FROM s),
scored AS (SELECT *, CASE tier WHEN 'HIGH' THEN 'BLOCKED' WHEN 'MEDIUM' THEN 'PENDING' ELSE 'APPROVED' END AS decision FROM sc),
c AS (SELECT count(*) FILTER (WHERE tier = 'HIGH' AND is_fraud) AS tp, count(*) FILTER (WHERE tier = 'HIGH' AND NOT is_fraud) AS fp,
             count(*) FILTER (WHERE tier <> 'HIGH' AND NOT is_fraud) AS tn, count(*) FILTER (WHERE tier <> 'HIGH' AND is_fraud) AS fn FROM scored),
r AS (SELECT is_fraud, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS rk FROM scored),
a AS (SELECT (sum(rk) FILTER (WHERE is_fraud) - count(*) FILTER (WHERE is_fraud) * (count(*) FILTER (WHERE is_fraud) + 1) / 2.0)
             / (count(*) FILTER (WHERE is_fraud) * count(*) FILTER (WHERE NOT is_fraud)) AS auc FROM r),
m AS (SELECT *, CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) * 1.0 / (tp + fp + tn + fn) ELSE 0.0 END AS accuracy,
             CASE WHEN tp + fp > 0 THEN tp * 1.0 / (tp + fp) ELSE 0.0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp * 1.0 / (tp + fn) ELSE 0.0 END AS recall FROM c)
SELECT tp, fp, tn, fn, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1, auc FROM m, a
