"""Statistical estimates, forecasts and clustering models fitted on ladder entries."""
