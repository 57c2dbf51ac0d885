"""Column-level building blocks: JSON decoding and encoding, header access."""
