"""DataFrame transformations that do not modify stored tables or move files."""
