"""Text preprocessing operators for LLM training. The rest of the package does not depend on them.

Each operator reads only the columns listed in its docstring, so extra columns never cause name
collisions. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
