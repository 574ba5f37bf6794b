-- How a row of the relation published differs from the same row of the relation restated.
CASE
    WHEN published.year IS NULL THEN 'added'
    WHEN restated.year IS NULL THEN 'removed'
    ELSE 'changed'
END AS change,
published.historic_mean::DECIMAL(20, 4) AS old_mean,
restated.historic_mean::DECIMAL(20, 4) AS new_mean,
coalesce(published.recent_mean_clicks_per_week, published.clicks_this_week)::DECIMAL(20, 4) AS old_recent,
coalesce(restated.recent_mean_clicks_per_week, restated.clicks_this_week)::DECIMAL(20, 4) AS new_recent
