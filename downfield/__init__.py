"""Features, models and projections for weekly football box scores, on Apache Spark."""
