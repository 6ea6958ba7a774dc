"""Operators that turn a raw text corpus into training data for language models.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``, and follow these conventions:

* Null text is treated as an empty string, and texts are never truncated.
* Rows with the same ``doc_id`` and ``text`` count as one document and all get the same result.
  Rows with a shared or null id are distinguished by their text. Operators that treat every row
  separately, such as packing and search, document this.
* Other columns are passed through, unless a result column of the same name overwrites them.
* Empty input produces an empty result with the usual schema.

The prefix trie takes conversation turns instead. Nothing else in the library depends on this
package.
"""
