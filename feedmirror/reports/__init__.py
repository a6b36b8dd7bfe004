"""Read-only analyses of the feed, the change logs and the mirrors."""
