"""Storage readers and writers for input tables, the warehouse, file systems and databases."""
