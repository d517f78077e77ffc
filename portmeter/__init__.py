"""portmeter: network port traffic accounting on Apache Spark.

Interface counters, captured SNMP messages and device inventory arrive as
tables or streams.  The DataFrame operators in this package turn them into
per-port load, daily and billing-period volumes, monthly 95/5 burst budgets
for single ports and shared contracts, load reports, OID-tree queries and
trap event tables.  Every operator takes DataFrames and returns a DataFrame,
so the same code serves batch backfills and Structured Streaming batches.

Layout:
    sources/    typed readers of the input tables, versioned writers
    functions/  Column expressions (time slots, addresses, OIDs, BER decoding)
    operators/  the DataFrame operators
    plans/      whole jobs over a folder of tables
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
