"""Data sources and sinks: landing folders, the layer store and folders of Parquet tables."""
