"""Match campaigns by name across platforms, renames and relaunches."""
