"""Reports on editors, tags, traffic, downloads and input quality."""
