"""Statistical models fitted to the archive: trends, estimates, forecasts, zones and fault scores."""
