"""streaming of reelhist."""
