"""General-purpose DataFrame operators that handle data skew, so a hot key never overloads a single task."""
