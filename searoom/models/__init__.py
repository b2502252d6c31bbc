"""Models trained on vessel tracks using Spark ML and DataFrame aggregations."""
