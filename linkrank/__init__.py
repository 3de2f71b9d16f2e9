"""Link analysis of wiki page dumps on Spark.

Dump lines become a link graph of DataFrames; pages are scored by passing
damped rank along the links for a fixed number of rounds; the result is a
table or a sorted tab-separated file. See ``linkrank.plans`` for whole jobs.
"""
