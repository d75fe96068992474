"""Operators that prepare training text: duplicate removal, filtering, scanning, encoding and sharding."""
