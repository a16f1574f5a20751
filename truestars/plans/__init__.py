"""Named queries over a folder of Parquet tables.

Each takes a session and the folder, and wires the tables to the operators that do the work. Those
that store something take an `output` folder, which defaults to a new one in the shared folder.
Where SQL can state a query's result, `sql/` holds that statement, and the tests compare the two.
"""
