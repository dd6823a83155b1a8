"""The queries: each takes a SparkSession and the folder holding the tables."""
