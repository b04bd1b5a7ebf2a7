"""DataFrame transformations for the star schema: pitch events, dimensions, fact and mart."""
