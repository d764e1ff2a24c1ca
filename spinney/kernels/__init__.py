"""NumPy helpers that run inside Spark tasks, always on a bounded number of rows."""
