"""N-gram counting and collocation extraction."""
