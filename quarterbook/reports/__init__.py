"""Reports on the stored expenses: rankings, growth, lookups, search and market statistics."""
