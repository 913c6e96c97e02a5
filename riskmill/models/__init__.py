"""Feature preparation, training, selection, persistence and explanation of default risk models."""
