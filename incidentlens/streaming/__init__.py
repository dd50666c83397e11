"""Structured Streaming versions of the reports and loads, with change-log sinks and a CLI."""
