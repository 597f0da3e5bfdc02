"""Schema definitions and readers for input tables and landed files."""
