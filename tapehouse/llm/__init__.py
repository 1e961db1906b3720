"""Operators that turn a raw text corpus into training data for language models.

Each operator takes and returns DataFrames; `tapehouse.llm.jobs` applies them to the tables in a
data folder. Nothing else in the library imports this package.
"""

from tapehouse.workspace import register_module_by_value

register_module_by_value(__name__)
