"""Readers and writers: input tables with explicit schemas, sheets, series, graph text, snapshots."""
