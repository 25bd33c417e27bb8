"""Classification, clustering and embedding models for stores and their products."""
