"""Storage for results and intermediate data: table writers, scratch space and versioned tables."""
