"""starload: a PySpark loader for an incremental star-schema warehouse.

Raw JSON records from paged APIs and lake files are validated, staged with
their lineage, fingerprinted, versioned into type-2 slowly changing
dimensions and turned into factless event facts tied to a calendar dimension.
"""
