"""DataFrame -> DataFrame operators: relational, reshaping, text, graph and ML."""
