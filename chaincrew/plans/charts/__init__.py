"""Define, compute, publish and read the 27 chart datasets."""
