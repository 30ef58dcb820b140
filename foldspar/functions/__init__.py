"""Row-wise expressions: columns in, columns out. They start no job and also work on streams."""
