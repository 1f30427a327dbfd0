"""Statistical models of markets: forecasts, segments, factors and anomalies."""
