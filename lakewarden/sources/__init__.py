"""Reading delivered files into bronze and writing layer tables."""
