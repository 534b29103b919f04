"""Declared schemas, readers for the ad and event tables, and writers."""
