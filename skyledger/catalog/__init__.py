"""Station catalog parsing, deduplication and change tracking."""
