"""Text corpus preprocessing for language-model training.

Nothing else in the library imports this subpackage; install it with the ``llm`` extra.
"""
