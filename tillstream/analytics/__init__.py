"""DataFrame transformations for feed, region, product and consumer reports."""
