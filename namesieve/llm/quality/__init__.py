"""Document quality filtering with a trained classifier and heuristic rules."""
