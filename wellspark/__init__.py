"""wellspark: Spark jobs for 96-well plate imaging assays.

Per-cell measurements exported as CSV files are merged with each
experiment's plate map, stored as parquet partitioned by experiment, and
explored and modelled with plain DataFrame-to-DataFrame functions:

* ``sources``    reading measurement CSV folders, plate maps and stored tables
* ``functions``  column expressions (well names, organoid keys, feature selection)
* ``operators``  filters, aggregates, orders, plate grids, sampling, densities,
                 scaling, PCA, clustering, neighbour graphs and layouts
* ``plans``      whole jobs built from the operators (merge, explore, learn)
* ``streaming``  Structured Streaming versions of the merge and the well tables
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so pandas-based
# steps run even where the package is not installed on the executors.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
