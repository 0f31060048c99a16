"""Column expressions shared by the extracts: term matching, exact time arithmetic, patient filters."""
