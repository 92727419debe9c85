"""Table storage for jobs: the layered data lake, scratch tables and tables with upsert support."""
