"""Declarative checks, quality flags and freshness monitoring. These report results and never modify data."""
