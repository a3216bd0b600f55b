"""Preparation of training text: scoring, deduplication, decontamination,
privacy, mixing, archiving and nearest-neighbour search over corpora."""
