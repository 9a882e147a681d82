"""DataFrame transformations that work with any declared schema."""
