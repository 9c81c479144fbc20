"""Column expression helpers. These build expressions without triggering Spark jobs."""
