"""Column expressions: fixed-width decoding and encoding, CSV fields, money."""
