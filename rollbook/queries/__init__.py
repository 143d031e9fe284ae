"""Ready-made runs of the jobs and reports for the term in ``rollbook.queries.setting``.

Every query is a function of a session and the folder of an extract. Jobs that write do so in a
fresh trial warehouse, so the extract never changes.

Where plain SQL can state a query's result, it stands beside the query as ``<NAME>_SQL``, in
DuckDB's dialect, over views named like the tables. It leaves out columns whose values are not
fixed, such as generated ids. The tests compare every query with its SQL.
"""
