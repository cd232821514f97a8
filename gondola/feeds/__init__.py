"""Parse and clean source documents. Nothing in this package writes to the warehouse."""
