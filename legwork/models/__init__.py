"""Models trained on curated flight legs."""
