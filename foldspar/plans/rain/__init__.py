"""Rain forecasts by farmers: time series features, forecast evaluation and rainfall classifiers."""
