"""Training-data operators: chat formatting, crawl records, licences, near-duplicates,
fingerprints, toxicity, URL rules, page text, subword encoding and benchmark leaks.

Every operator takes DataFrames and returns DataFrames. Nothing outside this
subpackage imports it.
"""
