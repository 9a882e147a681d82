"""Sessions, shared scratch space, size checks and concurrent actions."""
