"""Identity resolution: determine which documents, personal numbers and keys belong to the same person."""
