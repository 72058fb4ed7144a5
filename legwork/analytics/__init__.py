"""Analytics on flight legs. Functions expect curated legs unless documented otherwise."""
