"""Preparation of text corpora for language-model training.

Each module holds one operator over a Spark table: filtering pages by URL
rules, mixing sources, tokenising, exact vector search, removing copies,
formatting chats, scoring toxicity, dropping repeated lines and finding
licence notices. Nothing outside this package imports it.

Common rules: a NULL text counts as an empty one, an empty table gives an
empty result with the same columns, repeated rows stay separate rows unless an
operator says otherwise, and columns an operator doesn't need are either
carried along untouched or left out, so their names can't clash with its own.
"""

from pyspark import cloudpickle

import tripwise

# Executors need the code of the Python operators but may not have this
# package installed: pickle its functions by value.
cloudpickle.register_pickle_by_value(tripwise)
