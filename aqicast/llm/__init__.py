"""Training-data operators over text corpora: filters, duplicate removal, extraction, counting and packing."""
