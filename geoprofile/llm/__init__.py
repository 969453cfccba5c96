"""Operations for preparing language-model training data: documents and embeddings."""
