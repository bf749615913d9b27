"""Cleaning recipes: ordered lists of steps, saved as JSON and replayed on new data."""
