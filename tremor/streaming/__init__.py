"""Structured Streaming jobs over the fetched snapshot stream."""
