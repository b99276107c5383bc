"""Dashboards for merchandisers: product diagnostics, rankings, offers and scorecards."""
