"""Preparing text corpora for language-model training.

Deduplication, filtering, labelling, search and packing of documents, each as
one module with a general operator; ``queries`` applies them to the tables of a
dataset folder.
"""

import sys

from pyspark import cloudpickle

# Executors get the functions of this package with the job, so they need no
# installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
