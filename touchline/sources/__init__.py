"""Storage layer: input tables and files, scratch space, outputs and the catalog."""
