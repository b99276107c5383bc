"""Retail data warehouse with four layers: dimensions, facts, summaries and reports."""
