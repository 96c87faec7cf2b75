"""Feature transformers, regressors and model storage for demand forecasts."""
