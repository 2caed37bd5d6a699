"""Machine learning jobs. Each job writes and logs an evaluation report for its model."""
