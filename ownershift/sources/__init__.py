"""I/O for tables, workspaces, exports, databases and media storage."""
