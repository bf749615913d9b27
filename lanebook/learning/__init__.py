"""Machine learning models trained on inspection records and cleaning recipes."""
