"""Buyer segmentation by recency, frequency and monetary value (RFM), and campaigns targeting the segments."""
