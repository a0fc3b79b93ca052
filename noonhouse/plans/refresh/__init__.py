"""The daily refresh: the client dimension, the product dimension, then the sales fact."""
