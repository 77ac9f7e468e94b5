"""registrum: clinical-trial registry curation as Spark DataFrame jobs.

Landed registry pages go in; one clean, deduplicated and merged table of trials comes
out, together with lookups and summary counts. Every stage is a function from
DataFrames to a DataFrame, so Catalyst plans a whole run as one job graph.
"""

__version__ = "0.1.0"
