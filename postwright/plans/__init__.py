"""End-to-end jobs. Each reads from a store, applies operators and writes the results, and is safe to interrupt."""
