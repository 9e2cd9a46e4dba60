"""Statistical models of the fleet, trained and scored on Spark."""
