"""Models that learn parameters and predictions from historical data instead of relying on manual tuning."""
