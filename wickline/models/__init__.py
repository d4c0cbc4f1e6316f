"""Training and scoring direction models: one per symbol, fold or day, or one for all symbols."""

from pyspark import cloudpickle

import wickline

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(wickline)
