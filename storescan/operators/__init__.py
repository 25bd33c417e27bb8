"""DataFrame transformations that neither modify tables nor depend on the current time."""
