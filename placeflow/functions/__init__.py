"""Column expressions shared by the jobs; every one is a native Spark expression."""
