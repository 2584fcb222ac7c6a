-- Population stability index per feature: earlier 80 % of distinct transactions against the rest.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
s AS (SELECT *, row_number() OVER (ORDER BY timestamp, transaction_id) - 1 < floor(count(*) OVER () * 4 / 5) AS is_train FROM d),
numbers AS (
  SELECT is_train, feature, CASE WHEN isfinite(value) THEN value END AS value FROM (
    SELECT is_train, unnest(['amount', 'time_since_last_transaction', 'spending_deviation_score', 'velocity_score', 'geo_anomaly_score']) AS feature,
           unnest([amount, time_since_last_transaction, spending_deviation_score, velocity_score::DOUBLE, geo_anomaly_score]) AS value FROM s)),
ordered AS (SELECT feature, value, cume_dist() OVER (PARTITION BY feature ORDER BY value) AS share, count(*) OVER (PARTITION BY feature) AS n,
                   count(*) OVER (PARTITION BY feature ORDER BY value) AS upto FROM numbers WHERE is_train AND value IS NOT NULL),
cuts AS (SELECT feature, i, min(value) AS cut FROM ordered, range(1, 10) r(i) WHERE upto * 10 >= n * i GROUP BY feature, i),
binned AS (
  SELECT is_train, feature, CASE WHEN value IS NOT NULL THEN
         (SELECT count(*) FROM cuts c WHERE c.feature = numbers.feature AND c.cut < numbers.value)::VARCHAR END AS bin FROM numbers
  UNION ALL
  SELECT is_train, unnest(['transaction_type', 'merchant_category', 'location', 'device_used', 'payment_channel']),
         unnest([transaction_type, merchant_category, location, device_used, payment_channel]) FROM s),
cells AS (SELECT feature, bin, count(*) FILTER (is_train) AS a, count(*) FILTER (NOT is_train) AS b FROM binned GROUP BY feature, bin),
shares AS (SELECT feature, greatest(a / sum(a) OVER (PARTITION BY feature), 0.0001) AS p, greatest(b / sum(b) OVER (PARTITION BY feature), 0.0001) AS q FROM cells)
SELECT feature, count(*)::INT AS n_bins, sum((q - p) * ln(q / p)) AS psi FROM shares GROUP BY feature
