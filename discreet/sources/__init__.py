"""Readers and writers.

* :mod:`discreet.sources.tables`      -- Parquet tables by name
* :mod:`discreet.sources.delimited`   -- CSV/TSV files with pandas-style NA tokens
* :mod:`discreet.sources.hierarchy`   -- generalization hierarchies (read, write, load)
* :mod:`discreet.sources.dictionary`  -- JSON data-dictionary sidecars
* :mod:`discreet.sources.ingest`      -- schema-checked ingest of raw questionnaires
"""
