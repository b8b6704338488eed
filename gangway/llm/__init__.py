"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library depends on this package. Its operators share three conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Operators named ``with_...`` preserve all input rows, including duplicates, and all input
  columns. Added columns overwrite existing columns of the same name.
- All other operators read only the specified columns and ignore the rest.
"""
