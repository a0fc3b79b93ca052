"""Score texts with a word-level probabilistic suffix tree."""
