"""DataFrame operators: parsing, running aggregates, sessions, windows,
pairing, routing and set operations."""
