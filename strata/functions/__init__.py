"""Column-level functions: banding, label normalisation, strict text binding, time and hashing."""
