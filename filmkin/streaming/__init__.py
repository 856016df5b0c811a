"""Structured Streaming jobs. Each processes all available input files, then stops."""
