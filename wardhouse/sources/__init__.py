"""Data sources and sinks: the paginated API, the landing zone and stored tables."""
