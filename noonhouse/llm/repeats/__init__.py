"""Find and remove duplicate passages using enhanced suffix arrays."""
