"""Support assistant: parses free-text customer questions and generates natural-language answers from gold tables."""
