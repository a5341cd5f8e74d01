"""Models trained on the tables. Training is deterministic and uses aggregates computed by Spark."""
