"""Reading and writing the clinical tables."""
