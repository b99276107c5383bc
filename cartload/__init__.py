"""Warehouse, streaming and machine-learning jobs for an online shop and its freight carrier."""
