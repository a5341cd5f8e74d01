"""Text preprocessing for LLM training: extraction, filtering, deduplication, decontamination and tokenization."""
