"""quire: statistics over corpora of tagged play scripts on Spark.

Subpackages: ``functions`` (column expressions for the text rules and
globs), ``operators`` (DataFrame transforms: words, sentences, markers,
rankings, running values), ``sources`` (the corpus as tables or files),
``plans`` (the queries, each a function of a session and a data folder),
``sinks`` (reports and stored tables) and ``streaming`` (Structured
Streaming jobs).
"""
