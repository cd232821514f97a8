"""Column expressions: text, numbers, URLs, JSON, markup, prices and opening hours."""
