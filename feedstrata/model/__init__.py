"""Data model for the feed: observations, series and population records."""
