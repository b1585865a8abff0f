"""DataFrame transformations used to build the models."""
