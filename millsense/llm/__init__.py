"""Training-data preparation: filtering, deduplication, mixing, packing and labelling of text corpora."""
