"""End-to-end jobs. Each takes a SparkSession and a data folder and returns a DataFrame.

Jobs that write data also take an ``output`` path, which defaults to a scratch location. Predictions
are committed as the latest run at that path. Resumable jobs reject an existing path that was
initialized from different input; all other jobs require a new path.
"""
