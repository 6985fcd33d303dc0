"""Domain-independent utilities for arithmetic, dates, ordering and joins."""
