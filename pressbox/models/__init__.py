"""Rating, run value and prediction models fitted on the stored tables."""
