"""Column expressions used by every operator."""
