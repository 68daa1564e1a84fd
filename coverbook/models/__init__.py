"""Statistical models of the portfolio: rating, liability, forecasts, segments and anomalies."""
