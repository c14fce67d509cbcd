"""Data sources: input tables, the web, the landing area and landed files."""
