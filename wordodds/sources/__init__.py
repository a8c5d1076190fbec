"""Readers and writers for corpora, models and scores in text or Parquet format."""
