"""File-based batch jobs. Each takes a SparkSession and paths, and is safe to rerun."""
