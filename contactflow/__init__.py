"""contactflow: contact-campaign data jobs on Spark.

Three families of jobs live here, each a chain of DataFrame operators:

* lead intake   - customer workbooks -> one validated phone per row, exported and upserted;
* sales refresh - mailed sales workbooks -> the month so far replaced in the sales table;
* contact-base refresh - suppression rules, channel activity from a trailing window and
  contact-pressure ratios recomputed for every phone of the contact base.

Reports, validations, exports and streaming variants build on the same operators.
"""

__version__ = "0.1.0"
