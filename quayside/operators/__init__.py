"""DataFrame-level operators shared by the queries."""
