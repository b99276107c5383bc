"""Real-time traffic metrics from the behaviour log."""
