"""Training corpus preparation: filtering, near-duplicate removal, mixing and sharding.

Nothing else in the library depends on this package. Its functions take DataFrames and column
names. Output columns overwrite input columns of the same name; all other columns pass through.
"""

import sys

from pyspark import cloudpickle

from weirline.functions import names

# Pickle task code by value so that executors do not need this package installed.
for _module in (sys.modules[__name__], names):
    cloudpickle.register_pickle_by_value(_module)
