"""Data sources and sinks: exports, landed files, lookups and warehouse tables."""
