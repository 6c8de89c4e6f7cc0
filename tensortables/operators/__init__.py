"""Table-to-table operators over image, tensor, model and log tables."""
