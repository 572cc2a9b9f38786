"""DataFrame transformations. None of them modifies a hot table, the catalog or the store."""
