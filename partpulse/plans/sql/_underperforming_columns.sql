-- The columns of an underperforming table that follow its calendar labels.
mfr_name,
part_number,
historic_mean::DECIMAL(8, 4) AS historic_mean_clicks_per_week,
historic_stdev::DECIMAL(8, 4) AS historic_stdev_per_week,
confidence,
recent_value::DECIMAL(8, 4) AS recent_mean_clicks_per_week,
recent_drop::INT AS recent_drop_in_clicks,
confidence_met
