"""Text models for product reviews: rating prediction and tagging."""
