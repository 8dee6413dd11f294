"""Operators that prepare text, chats, pages and embeddings for language-model training."""
