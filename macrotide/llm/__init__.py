"""Operators that prepare text, vectors and conversations for language-model training.

Each module holds one operator; ``words`` and ``components`` are shared helpers. Nothing outside
this subpackage imports it.
"""
