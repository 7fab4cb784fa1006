"""Column expressions for paths, account folders and move commands, without Python UDFs."""
