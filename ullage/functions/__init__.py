"""Column expressions: wall-clock arithmetic, calibration, cell parsing and message payloads."""
