"""Jobs: each function of (spark, folder) reads the log tables in ``folder``
and returns one result DataFrame.  Operators underneath take DataFrames."""
