"""navline: private-markets fund warehouse and performance analytics on Spark.

Raw administrator extracts (funds, investors, commitments, cashflows, investor
allocations, valuations, assets, FX rates, calendar) are landed with declared
schemas, modelled as staging views, a star schema and a quarterly performance
mart, and reported on: cumulative paid-in and distributions, DPI/RVPI/TVPI,
break-even, J-curves, XIRR, investor allocations and capital accounts.
"""

__version__ = "0.1.0"
