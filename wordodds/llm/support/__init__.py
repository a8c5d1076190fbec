"""Shared utilities for training-data operators: Arrow tasks, skew-aware joins, connected components and file output."""
