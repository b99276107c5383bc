"""User labels derived from demographics, behaviour and orders, combined into user profiles (portraits)."""
