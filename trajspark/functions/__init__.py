"""Column functions: geometry predicates and measures, keys, time parsing."""
