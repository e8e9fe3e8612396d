"""End-to-end jobs over the project tables; each takes (spark, folder) and returns a DataFrame."""
