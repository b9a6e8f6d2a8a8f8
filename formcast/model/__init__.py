"""Training, scoring, persistence and evaluation of the points model."""
