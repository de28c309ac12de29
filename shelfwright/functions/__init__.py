"""Column expressions for text, prices, URLs, JSON and HTML."""
