"""Structured Streaming jobs: continuous merge of arriving CSV files and
well tables kept up to date as rows arrive."""
