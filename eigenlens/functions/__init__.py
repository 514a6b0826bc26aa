"""Column expressions for paths, vectors, text fields, run timestamps and encoded images."""
