"""Column expressions shared by the operators."""
from tabprep.functions.text import clean_cell_text

__all__ = [
           "clean_cell_text"]
