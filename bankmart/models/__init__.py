"""Machine learning jobs. Features are built with DataFrame aggregates and models are fitted with Spark ML."""
