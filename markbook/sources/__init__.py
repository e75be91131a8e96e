"""Data sources and sinks: table folders, message feeds, databases and text files."""
