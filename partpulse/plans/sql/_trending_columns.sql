-- The columns of a trending table that follow its calendar labels.
mfr_name,
part_number,
historic_mean::DECIMAL(8, 4) AS historic_mean_clicks,
historic_stdev::DECIMAL(8, 4) AS historic_std_dev,
confidence,
recent_clicks::INT AS clicks_this_week,
margin::DECIMAL(8, 4) AS delta_more_than_one_stddev,
confidence_met
