"""Library tests, with synthetic plant data and plain-Python reference implementations."""
