"""Writing, reading and maintaining data lake datasets."""
