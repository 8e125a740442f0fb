"""sectorflow: a daily sector-rotation equity workload expressed as Spark jobs.

The library turns landed vendor price fetches, the instrument universe, economic
releases, restriction pages and broker read-backs into cleaned bar history,
features, one sparse linear model per sector ETF, long/short stock picks and the
order tables a trading desk hands to its broker.  Every operator is a
``DataFrame -> DataFrame`` function over long tables that covers all
instruments at once; nothing loops over symbols on the Spark driver.

Layout:

* ``sources``   - readers and writers (Parquet tables, legacy CSV, HTML, workbooks)
* ``functions`` - column expressions shared by operators (rounding, returns, ticks)
* ``operators`` - the relational and window operators
* ``plans``     - end-to-end jobs that compose operators over a table folder
* ``streaming`` - Structured Streaming forms of the refresh and trading jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
