"""Jobs: each function takes a SparkSession and the folder holding the input tables.

Jobs compose operators from ``tillwatch.operators`` over the input tables,
write the tables a job owns (quarantines, enriched series, verdicts, outboxes)
to the workspace and return their result as a DataFrame.
"""
