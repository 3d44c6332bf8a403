"""DataFrame transformations from raw feeds to the star schema."""
