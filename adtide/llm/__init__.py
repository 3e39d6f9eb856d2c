"""Operators for preparing language-model training data from a corpus of documents.

Each module holds one operator on DataFrames: token counts, source mixing, sharding,
quality and toxicity scoring, near-duplicate detection for texts and vectors, vector
search, and token encoding with its file format. ``queries`` applies them to the corpus
tables with production parameters.

Functions that run inside tasks are shipped by value, so executors need the libraries a
function uses, but not this package.
"""

import sys

from adtide.session import ship_by_value

ship_by_value(sys.modules[__name__])
