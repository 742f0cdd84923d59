"""keyfold: keyed map-and-reduce analytics on Spark DataFrames.

Operators take and return DataFrames and leave planning and execution to
Spark. The subpackages are:

* ``sources``   - declared table schemas, integer ranges, hand-built rows,
                  result sinks and clean-ingest jobs.
* ``functions`` - column expressions: English number names, text splitting,
                  and user Python functions (map, flat map, reduce).
* ``operators`` - keyed mapping, reducing, ordered folds, digit and letter
                  frequencies, word counts, record feeds, approximate counts.
* ``plans``     - whole jobs over a folder of tables, including the profile
                  reports and the parametric sweep.
* ``streaming`` - the running versions of the counts and the record feed.
"""

__version__ = "0.1.0"
