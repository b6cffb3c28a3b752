"""plans of reelhist."""
