"""Training data preparation for language models. Nothing else in the library depends on this subpackage."""
