"""Models fitted to sensor readings and manual measurements: curves, parameters, forecasts and scores."""
