"""Input readers and storage for outputs and intermediate results."""
