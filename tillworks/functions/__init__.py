"""Column expressions for shop data. All use built-in Spark functions and none can fail a job."""
