"""Source readers, API response parsers and table storage."""
