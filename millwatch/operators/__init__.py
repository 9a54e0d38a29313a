"""Storage-agnostic DataFrame transformations and model training."""
