"""Score documents for toxicity with a recurrent network over overlapping windows."""
