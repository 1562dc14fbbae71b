"""DataFrame operators of the sensor jobs."""
