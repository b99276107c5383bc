"""Table operators shared across jobs. All of them maintain parallelism under key skew."""
