"""Business logic as pure DataFrame transformations, with one module per domain."""
