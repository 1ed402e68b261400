"""Table-level jobs composed from the operators: routes, layers, loads and the report."""
