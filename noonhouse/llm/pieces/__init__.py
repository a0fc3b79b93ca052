"""Encode text to SentencePiece token ids and decode ids back to text."""
