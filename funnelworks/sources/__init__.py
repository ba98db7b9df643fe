"""Readers of landed inputs: parquet tables, JSON pages, header-and-rows reports,
delimited text held in columns."""

from funnelworks.sources.landed import landed_path, read_landed

__all__ = ["landed_path", "read_landed"]
