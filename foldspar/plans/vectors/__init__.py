"""Classification of embeddings produced by an external encoder."""
