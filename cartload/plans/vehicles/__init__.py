"""Vehicle message jobs: mileage, payload decoding and column encryption."""
