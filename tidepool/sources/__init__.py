"""Reading stored tables, file-name attributes, web pages and writing outputs."""
