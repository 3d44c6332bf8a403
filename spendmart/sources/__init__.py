"""Data sources and sinks: raw feeds, deliveries, warehouse tables and scratch storage."""
