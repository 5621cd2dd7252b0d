"""Weather readings from the polled stations."""
