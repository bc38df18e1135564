SELECT site_id, target_date,
  arg_min(log_seq, log_seq) AS log_seq, arg_min(predicted_aqi, log_seq) AS predicted_aqi,
  arg_min(model_variant, log_seq) AS model_variant, arg_min(logged_at, log_seq) AS logged_at, count(*) AS n_logged
FROM prediction_log GROUP BY site_id, target_date
