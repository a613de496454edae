"""Structured Streaming stages: landed files to bronze, bronze to silver, and
streaming aggregates and de-duplication over the landing stream."""
