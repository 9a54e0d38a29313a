"""Sources and sinks for readings, messages and models."""
