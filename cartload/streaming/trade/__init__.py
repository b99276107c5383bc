"""Real-time trade facts and metrics from the shop's change feed."""
