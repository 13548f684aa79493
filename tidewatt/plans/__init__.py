"""Compositions of the curation steps into datasets and reports."""
