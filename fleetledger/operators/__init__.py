"""Domain-independent DataFrame operators that are robust to skewed keys."""
