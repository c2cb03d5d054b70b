"""Column expressions for text, numbers, CNPJs, quarters, links and delimited records."""
