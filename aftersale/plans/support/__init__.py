"""Customer support: match requests to customers and answer them from gold tables."""
