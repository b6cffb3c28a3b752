"""functions of reelhist."""
