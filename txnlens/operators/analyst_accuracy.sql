-- Per analyst: action counts, block precision, share of fraud blocked and median decision delay.
WITH r AS (SELECT * FROM analyst_reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1),
t AS (SELECT DISTINCT transaction_id, is_fraud, timestamp AS txn_ts FROM txn_log),
k AS (SELECT r.review_id, r.transaction_id, lower(trim(r.action)) AS action, r.analyst, r.reviewed_at, t.is_fraud, t.txn_ts
      FROM r JOIN t USING (transaction_id) WHERE r.action IS NOT NULL)
SELECT analyst, count(*) AS n_reviews, count(*) FILTER (WHERE action = 'block') AS n_block,
       count(*) FILTER (WHERE action = 'verify') AS n_verify, count(*) FILTER (WHERE action = 'approve') AS n_approve,
       CASE WHEN count(*) FILTER (WHERE action = 'block') > 0
            THEN count(*) FILTER (WHERE action = 'block' AND is_fraud) * 1.0 / count(*) FILTER (WHERE action = 'block') END AS block_precision,
       CASE WHEN count(*) FILTER (WHERE is_fraud) > 0
            THEN count(*) FILTER (WHERE action = 'block' AND is_fraud) * 100.0 / count(*) FILTER (WHERE is_fraud) END AS fraud_blocked_pct,
       quantile_cont((epoch_us(reviewed_at) - epoch_us(txn_ts)) / 3600000000.0, 0.5) AS median_delay_hours
FROM k GROUP BY analyst ORDER BY analyst
