"""Jobs that read and write tables at caller-specified locations."""
