"""Schema definitions, and readers and writers for tables and files.

Writers never overwrite or delete data: they either append or create a new version.
"""
