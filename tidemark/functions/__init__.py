"""Column-level functions: payload decoding, time and text normal forms."""
