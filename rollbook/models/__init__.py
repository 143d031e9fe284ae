"""Small Spark MLlib models trained on features aggregated in Spark."""
