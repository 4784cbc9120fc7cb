"""sheetfold: turn statistical reports laid out for people into tidy fact tables with Spark.

The library has three parts:

* extraction of report sheets (merged multi-row headers, indented hierarchies,
  embedded subtotals, suppressed cells, footnotes) into long fact tables,
* rollups of the six program fact tables without counting subtotals twice,
* flow graphs (nodes, weighted edges, slices, display views) derived from facts.

Every operator is a ``DataFrame -> DataFrame`` transform or a Column builder, so
Catalyst plans the whole job and pushes filters and projections to the scans.
"""

__version__ = "0.1.0"
