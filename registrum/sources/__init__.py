"""Sources: landed pages, their triage, and per-registry extraction."""
