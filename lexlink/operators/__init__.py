"""DataFrame -> DataFrame operators for text and link analytics."""
