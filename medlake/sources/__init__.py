"""Reading source tables and writing period-partitioned warehouse tables."""
