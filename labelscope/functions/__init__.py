"""Column expressions: strict date parsing, text lengths, cyclic encodings."""
