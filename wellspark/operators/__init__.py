"""DataFrame-to-DataFrame operators of the assay."""
