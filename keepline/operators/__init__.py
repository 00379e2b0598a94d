"""DataFrame transformations, from cleaning raw records to monitoring deployed models."""
