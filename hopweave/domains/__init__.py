"""Built-in jobs and reports, with one package per data domain.

Each package's modules accept DataFrames, graphs and stores, so they are independent of the data source. `queries`
runs them against a folder of Parquet tables, and `sql/` defines each query's expected result in DuckDB SQL.
"""
