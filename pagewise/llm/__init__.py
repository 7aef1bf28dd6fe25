"""Operators for building training data from large text corpora.

* ``fingerprints``  MinHash fingerprints and near-duplicate classes
* ``packing``       documents packed into fixed-length token sequences
* ``warc``          web pages written to WARC archives and read back
* ``pseudonyms``    personal numbers, dates and addresses replaced in format
* ``mixing``        sources mixed to target weights
* ``quality``       documents judged by a character n-gram language model
* ``shards``        whole groups of rows spread over shards of equal size
* ``neighbours``    exact top-k search by inner product
* ``simhash``       near-duplicate groups by SimHash bit distance
* ``chat``          conversations formatted as training text and read back
* ``urls``          pages allowed or blocked by rules on host and path
* ``repair``        conversations with faulty turns repaired at least cost
* ``periodic``      words that repeat with a fixed period, found and cut

Every operator takes and returns DataFrames; ``queries`` applies them to the
tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the task, so workers need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
