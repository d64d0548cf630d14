"""Column-expression helpers used by the operators and jobs."""
