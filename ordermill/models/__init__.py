"""Models trained on order data: per-order predictions, demand forecasts and postcode segments."""
