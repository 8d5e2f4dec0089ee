"""Operators that prepare text for training language models: cleaning,
filtering, deduplication, decontamination, scoring, counting and packing."""
