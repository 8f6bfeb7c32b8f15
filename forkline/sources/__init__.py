"""Reading and writing marketplace tables."""
