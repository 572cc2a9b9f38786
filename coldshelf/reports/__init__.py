"""Read-only reports on policies, the archive and the hot tables."""
