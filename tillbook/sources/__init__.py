"""Data sources and sinks: channel formats, landing directories, catalog files and tables."""
