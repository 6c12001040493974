"""Social workload: a nested tweet capture flattened, ranked and profiled."""
