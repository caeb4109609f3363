"""Input readers, feed validation and table storage."""
