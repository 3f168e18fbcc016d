"""Compute kernels that run inside Spark tasks on size-bounded batches, tiles and files."""
