"""Port-call analytics over stored crawl responses, as PySpark DataFrame jobs."""
