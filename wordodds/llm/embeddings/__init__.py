"""Near-duplicate detection for embeddings: prefilter with binary codes, then verify with exact cosine similarity."""

from wordodds.llm.embeddings.join import near_duplicate_vectors

__all__ = ["near_duplicate_vectors"]
