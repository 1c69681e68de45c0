"""Rule dictionaries and column expressions."""
