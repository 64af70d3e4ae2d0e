"""Transformations that build the project history and the financial, delivery and HR marts from staging tables."""
