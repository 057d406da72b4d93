"""Role-based access control and the right to erasure."""
