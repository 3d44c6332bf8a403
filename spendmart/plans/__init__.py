"""End-to-end batch jobs. Each updates its warehouse atomically and is safe to rerun."""
