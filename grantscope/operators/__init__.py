"""DataFrame operators: building, cleaning, auditing, reporting and network analysis."""
