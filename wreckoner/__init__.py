"""Road-collision analytics on Apache Spark."""
