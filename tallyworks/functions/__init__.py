"""Column expressions: tokenizers, field splitting, time and count parsing, file names."""
