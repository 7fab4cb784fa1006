"""Jobs that compose the operators and commit their results atomically."""
