"""Shared test helpers: row builders, an edge-case dataset and result comparison."""
