"""The named queries and jobs.

Every public function here takes ``(spark, root)``, where ``root`` is a
folder holding the input tables as Parquet, and returns a DataFrame.  Jobs
that store data write under a fresh folder of the session's checkpoint
folder and return what they stored, read back.
"""
