"""DataFrame transformations for fuel level, consumption and sensor analytics."""
