"""Model training and scoring on telemetry data."""
