"""DataFrame -> DataFrame analytics over the social tables."""
