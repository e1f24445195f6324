"""DataFrame transformations for data preparation, similarity, prediction and evaluation."""
