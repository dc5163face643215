"""Column expressions shared by the jobs."""

from rivulet.functions.text import comma_items, join_rendered, render, split_dropping_trailing, whitespace_tokens

__all__ = [
    "comma_items",
    "join_rendered",
    "render",
    "split_dropping_trailing",
    "whitespace_tokens",
]
