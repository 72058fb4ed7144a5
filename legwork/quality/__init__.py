"""Data quality checks against the contract. They run before cleaning, which masks violations."""
