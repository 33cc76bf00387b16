"""Wiring: the warehouse facade, named queries and build jobs."""
