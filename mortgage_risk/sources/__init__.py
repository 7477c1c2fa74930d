"""Read input tables and store results."""
