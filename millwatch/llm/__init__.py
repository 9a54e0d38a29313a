"""Text corpus preparation for language model training: cleaning, mixing, packing, archiving and search.

This subpackage is pickled by value, so executors need its third-party dependencies but not millwatch itself.
Code that runs on executors must therefore not depend on millwatch modules outside this subpackage.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
