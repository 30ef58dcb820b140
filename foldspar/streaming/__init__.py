"""Structured Streaming jobs. Each processes all available files and resumes from its output directory."""
