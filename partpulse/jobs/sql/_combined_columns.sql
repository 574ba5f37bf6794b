-- The columns of both report tables side by side that follow the calendar labels.
mfr_name,
part_number,
historic_mean::DECIMAL(8, 4) AS historic_mean,
historic_stdev::DECIMAL(8, 4) AS historic_stdev,
confidence,
if(report = 'underperforming', recent_value, NULL)::DECIMAL(8, 4) AS recent_mean_clicks_per_week,
if(report = 'underperforming', recent_drop, NULL)::INT AS recent_drop_in_clicks,
if(report = 'trending', recent_clicks, NULL)::INT AS clicks_this_week,
if(report = 'trending', margin, NULL)::DECIMAL(8, 4) AS delta_more_than_one_stddev,
confidence_met
