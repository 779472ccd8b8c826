"""Business jobs composed from the shared operators, one module per area."""
