"""Reading, ingesting, inserting into and storing the social tables."""
