"""Column expressions for data cleaning and sales metrics, implemented entirely with built-in Spark functions."""
