"""Storage layer: source files, lake tables, scratch space and their schemas."""
