"""DataFrame -> DataFrame building blocks; each is a lazy Spark plan."""
