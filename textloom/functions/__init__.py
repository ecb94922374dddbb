"""Column expressions and per-row helpers: word rules, the BPE codec, tokenizers."""
