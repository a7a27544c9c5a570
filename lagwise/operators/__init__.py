"""DataFrame operators over series, hold-out pairs and forecasts."""
