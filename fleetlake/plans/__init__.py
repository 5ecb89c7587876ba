"""Runnable queries and layer jobs.

Each public function of the query modules takes ``(spark, tables_dir)`` --
the session and the folder that holds the input tables -- and returns a
DataFrame.  Jobs that write take their output root as an argument and default
to a fresh folder under the cluster's shared checkpoint folder.
"""
