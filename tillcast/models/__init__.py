"""Models fitted to historical data to validate the forecast's assumptions."""
