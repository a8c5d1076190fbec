"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates."""

from wordodds.llm.minhash.join import drop_near_duplicates, near_duplicate_classes
from wordodds.llm.minhash.signatures import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "near_duplicate_classes"]
