"""Text preprocessing for language-model training: filtering, deduplication and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Models and
fingerprints are column functions evaluated independently for each row. Operators that compare
documents first deduplicate them by id (see ``documents.deduplicate_by_id``).
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
