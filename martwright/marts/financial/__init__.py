"""The financial mart: project revenue and costs. Its dimensions use hashed surrogate keys."""
