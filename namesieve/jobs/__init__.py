"""End-to-end batch jobs that write their results to the given paths."""
