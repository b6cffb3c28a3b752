"""operators of reelhist."""
