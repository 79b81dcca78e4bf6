"""Column expressions shared by the operators."""

from tessera.functions.hashing import keyed_uniform
from tessera.functions.text import number_text

__all__ = ["keyed_uniform", "number_text"]
