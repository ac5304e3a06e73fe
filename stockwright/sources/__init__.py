"""Read inputs, write results and persist intermediate data on shared storage."""
