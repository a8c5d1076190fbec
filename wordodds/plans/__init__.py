"""Jobs that chain operators and write their results. Existing output is never overwritten."""
