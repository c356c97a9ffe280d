-- Account-history ranges and medians, split dates, mean amount and median term over the feature table.
WITH f AS ({build_loan_features})
SELECT min(history_months) AS min_history, quantile_cont(history_months, 0.5) AS median_history, max(history_months) AS max_history,
  min(months_observed) AS min_months_observed, quantile_cont(months_observed, 0.5) AS median_months_observed,
  max(loan_date) FILTER (WHERE split = 'train') AS last_train_date, min(loan_date) FILTER (WHERE split = 'test') AS first_test_date,
  avg(CAST(amount AS DOUBLE)) AS mean_amount, quantile_cont(CAST(duration_months AS DOUBLE), 0.5) AS median_duration
FROM f
