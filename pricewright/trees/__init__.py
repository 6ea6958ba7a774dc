"""NumPy routines to train, traverse and explain one model's trees within a single task."""
