"""Column functions: casts, codes, keys, durations and calendar helpers."""
