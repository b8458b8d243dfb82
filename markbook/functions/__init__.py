"""Column expressions shared by the operators."""
from markbook.functions.holders import collect_holders, grouped_holders_text, holder, holders_text
from markbook.functions.numbers import trunc_div
from markbook.functions.text import clean_line, id_class, line_status, tokens

__all__ = [
    "clean_line",
    "collect_holders",
    "grouped_holders_text",
    "holder",
    "holders_text",
    "id_class",
    "line_status",
    "tokens",
    "trunc_div",
]
