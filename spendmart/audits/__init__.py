"""Feed audits: data profiling, arrival latency and spend reconciliation."""
