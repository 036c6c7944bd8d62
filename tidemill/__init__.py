"""tidemill: move and refresh warehouse tables with Spark.

A source query (Spark SQL over catalog tables, or SQL shipped to a relational
database over JDBC) is read in parallel and loaded into a target table by
appending, replacing the table, or refreshing one partition or one business
day.  Every refresh is staged first, so a failing source leaves the target as
it was, and every load reports what it read and wrote, counted in the same
pass as the write.
"""

__version__ = "0.1.0"
