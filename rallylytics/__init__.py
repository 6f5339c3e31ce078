"""rallylytics: volleyball play-by-play analytics on Spark.

The package turns volleyball scouting data into a fact table of ball touches and
points with rally context, and computes player and team reports from it:

* ``sources``   read the project tables and parse archived match-file text;
* ``functions`` column expressions (touch-code decoding, name normalisation, ratios);
* ``operators`` DataFrame -> DataFrame building blocks (current log, facts, reports,
                trend curves, runs, identity clusters, data checks);
* ``plans``     the named jobs, each a function of ``(spark, tables_dir)``;
* ``streaming`` incremental versions of the load jobs on Structured Streaming.
"""

__version__ = "0.1.0"
