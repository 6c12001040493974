"""Workload plans: DataFrame-to-DataFrame transforms for social, calls and marts."""
