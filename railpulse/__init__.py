"""railpulse: train movement loading, quality checks and punctuality analytics on Spark."""
