"""tallyframe: categorical frequency analysis of CSV extracts on Spark.

Reads headered CSV extracts (as files or as a table of lines) in a standard
or a verbatim reading, counts rows by one or more chosen columns, orders and
renders the counts, keeps computed results in a store for reuse, and saves
them as text reports or JDBC tables. Every step is a DataFrame operation
planned by Catalyst, so neither the input nor a result has to fit on the
driver.
"""
