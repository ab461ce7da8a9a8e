"""Structured Streaming jobs over the sensor topic. Each resumes from its own checkpoint."""
