"""Client and product dimensions: surrogate keys, history, changes, merges and deduplication."""
