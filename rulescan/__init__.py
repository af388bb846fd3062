"""rulescan: regular-expression rule sets matched against large line tables on Spark.

The engine takes a table of text lines and a table of rules and computes,
with DataFrame operators, which rules match each line: as distinct pairs, as
match events by end offset, as ordered id lists per line, or as counts per
line, rule, dataset and run, together with run metrics and run comparisons.
"""

import sys

from pyspark import cloudpickle

# The few pandas UDFs of the package (rule checks, metric formatting) are
# shipped to Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
