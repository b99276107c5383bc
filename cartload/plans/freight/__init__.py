"""Freight carrier data warehouse: dimensions, shipment and trip facts, and summary tables."""
