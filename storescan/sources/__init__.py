"""Data I/O: crawl archives, JSON rows, table schemas and warehouse tables."""
