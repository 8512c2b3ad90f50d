"""NumPy routines that run inside Spark tasks, on one series or one partition at a time."""
