"""Models trained with Spark MLlib on the mart and the staged page views."""
