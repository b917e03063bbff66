"""Column-level building blocks: JSON field extraction, change hashes, time text checks."""
