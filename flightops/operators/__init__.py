"""DataFrame operators of the flight-operations pipeline."""
