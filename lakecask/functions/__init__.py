"""Column expressions: hashing, text normalisation, coordinates and JSON page parsing."""
