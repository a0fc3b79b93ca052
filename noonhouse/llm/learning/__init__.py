"""Small models trained with NumPy on bounded samples."""
