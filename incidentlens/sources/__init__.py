"""Readers for the input tables: Parquet folders by table name, and CSV or Parquet files by path."""
