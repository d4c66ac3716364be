"""fuelscope: fuel-surcharge analytics on Spark.

The library turns shipment records, published lane rates and diesel price
feeds into weekly fuel cost per mile, compares it with projected surcharge
bands and shipper surcharge schedules, and keeps the source tables current as
new versions arrive.  Everything is expressed with the DataFrame API so that
Catalyst plans it and it scales with the cluster.

Layout:
    functions/  Column -> Column building blocks (dates, ZIP codes, segments, money)
    operators/  DataFrame -> DataFrame building blocks (exact ranks and quantiles,
                rolling means, projection band, box statistics, comparisons)
    sources/    readers for the stored tables, JSON price payload parsing and
                latest-version reductions
    plans/      the reports: load and rate studies, price series, data quality
    streaming/  incremental and streaming maintenance of tables and reports
"""

__version__ = "0.1.0"
