"""Scans and sinks: the lake's layers on storage, and the sources of raw Bronze records."""
