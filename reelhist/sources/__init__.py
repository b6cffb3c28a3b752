"""sources of reelhist."""
