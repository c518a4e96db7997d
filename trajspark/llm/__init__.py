"""Operators that prepare training text: packing, deduplication, filters, search, scoring, mixing, archives."""
