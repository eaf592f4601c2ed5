"""paddock: incremental motor-racing analytics on Apache Spark.

Dated raw drops of circuits, races, teams, drivers, results, pit stops, lap
times and qualifying are loaded into typed tables (full refresh for
dimensions, keyed upserts for facts), widened into presentation tables,
and summarised as standings, dominance reports and race analytics.  Every
job is a DataFrame-to-DataFrame function; storage happens at the edges.
"""

__all__ = ["session", "entities"]
