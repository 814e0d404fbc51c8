"""Machine learning models for cases that the hand-written rules don't cover."""
