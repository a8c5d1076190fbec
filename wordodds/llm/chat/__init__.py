"""Format conversations as training examples: windows of complete turns within a token budget, with a loss mask."""

from wordodds.llm.chat.audit import audit_windows
from wordodds.llm.chat.windows import Budget, format_windows

__all__ = ["Budget", "audit_windows", "format_windows"]
