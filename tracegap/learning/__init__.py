"""Models fitted to laps and telemetry: ratings, forecasts, clusters and detectors."""
