"""Readers for the assay's inputs: stored tables, measurement CSV folders and plate maps."""
