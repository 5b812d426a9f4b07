"""Column expressions for timestamps, nested paths, JSON text and clinical values."""
