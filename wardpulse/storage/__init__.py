"""Storage on the shared file system: scratch space, atomic outputs and keyed tables."""
