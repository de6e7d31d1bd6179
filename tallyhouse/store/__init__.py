"""The operational store: validates the feeds and merges them into fifteen normalised tables."""
