"""Structured Streaming jobs over landing folders: triage, extraction and merge."""

# Files one micro-batch takes from a landing folder: bounds what a batch persists
# and parses, so a large backlog is worked off in steps instead of one batch.
DEFAULT_FILES_PER_TRIGGER = 1000
