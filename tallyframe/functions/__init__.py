"""Column expressions: trimming, field splitting and decoding, time parsing."""
