"""Machine learning models. Each is trained on earlier data, saved, applied as saved, and evaluated on held-out data."""
