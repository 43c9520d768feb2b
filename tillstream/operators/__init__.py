"""DataFrame transformations that implement the steps of the order service."""
