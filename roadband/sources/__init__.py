"""Data sources and sinks: CSV deliveries, message logs and keyed tables."""
