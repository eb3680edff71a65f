"""Multi-step jobs that maintain warehouse tables. Each is safe to rerun after a failure."""
