"""Tweet pipelines: vocabularies, token sequences and three-class classification."""
