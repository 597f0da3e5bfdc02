"""Transform landed provider responses into snapshot rows or fetch failure reasons."""
