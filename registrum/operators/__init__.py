"""DataFrame operators: curation, merging into the stored table, and reports."""
