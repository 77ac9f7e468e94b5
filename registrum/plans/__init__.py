"""Whole jobs: a batch run from landed pages, and a replay of extracted runs."""
