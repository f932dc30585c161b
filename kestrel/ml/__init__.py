"""Feature pipelines, classifiers, forecasters and their metrics (Spark MLlib)."""
