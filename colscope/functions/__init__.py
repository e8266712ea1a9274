"""Column expressions shared by all operators. Nothing here triggers a Spark job."""
