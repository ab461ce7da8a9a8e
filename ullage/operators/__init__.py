"""Time series operators that stay parallel even when the data is skewed towards a single tank."""
