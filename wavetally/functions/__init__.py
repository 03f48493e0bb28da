"""Column expressions. They use built-in Spark functions unless a module states otherwise."""
