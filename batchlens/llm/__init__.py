"""Training-data preparation for language models: filtering, de-duplication, tokens, packing."""
